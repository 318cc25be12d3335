"""bodega: data-warehouse ETL and BI jobs expressed as Spark DataFrame plans.

The package cleans raw flight-booking and sales records, loads them into
normalized and star-schema models with repeatable surrogate keys, and answers
reports, KPIs, hierarchy rollups and cube queries over those models.

Layout:
    functions  column-to-column helpers (parsing, text, dates, arithmetic)
    operators  reusable DataFrame-to-DataFrame steps (keys, lookups, checks)
    sources    readers and writers (CSV, delimited feeds, JDBC, Parquet tables)
    plans      the domain pipelines: flights, booking star, dashboard, sales, OLAP
    streaming  Structured Streaming variants of the ingest jobs
    jobs       one entry point per job, taking (spark, root) where root holds
               the input tables as <root>/<table>.parquet
"""

__version__ = "0.1.0"
