"""Query plans: one function per query, each taking (spark, folder)."""
