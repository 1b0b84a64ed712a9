"""Engagement and attribution analytics for a social app's event log, on Spark.

The package turns the raw client event log and the daily profile snapshots into
report tables: boost purchase and attribution tables, repurchase features, a
tap-to-chat funnel, search-filter usage, regional cohort extracts, free-tier
activity, data-quality reports, graph and sketch summaries, and streaming
versions of the live counters.

Layout:

* ``engagekit.sources``   declared schemas, table readers and the versioned table store
* ``engagekit.functions`` column expressions (payload fields, ids, clock arithmetic, tags)
* ``engagekit.operators`` reusable DataFrame transformations
* ``engagekit.plans``     the report jobs, one function per table
* ``engagekit.streaming`` Structured Streaming jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
