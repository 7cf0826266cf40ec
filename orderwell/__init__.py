"""orderwell: quality-gated order loads on Spark.

A daily export of orders is read, deduplicated, scored against row rules and
gated; clean rows are upserted into a current-state table and appended to a
history table, models and data checks are rebuilt, and every run is recorded
in a ledger. Every step is a DataFrame operator that stays distributed from
scan to sink.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
