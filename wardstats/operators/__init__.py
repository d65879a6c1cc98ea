"""Reusable operators over any table: joins, aggregates, ordering, intervals."""
