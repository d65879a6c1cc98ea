"""wardstats: hospital reporting and table-quality jobs on Spark.

The library turns eight raw hospital tables (patients, admissions, diagnoses,
diagnosis dictionary, lab results, lab dictionary, transfers and ICU stays)
into admission-level facts, outcome summaries, diagnosis and lab profiles,
SQL views, dashboard datasets and data-quality reports.  Every job is a plain
function that builds a lazy Spark DataFrame from built-in expressions, so the
same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
