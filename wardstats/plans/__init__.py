"""Hospital jobs composed from the reusable operators: reports, views,
dashboard datasets, quality checks, analytics, models and publishing."""
