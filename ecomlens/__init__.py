"""ecomlens: daily e-commerce reporting over a nested web-analytics event export, on Spark.

The package turns the raw event log (one row per collected event, with repeated
key/value parameters and item arrays) into reporting tables: funnels, segment KPIs,
revenue per user, checkout errors and recovery, add-to-cart attribution, item
engagement and product-page performance.

Layout:
    functions/  column expressions (parameter lookup, session keys, URL parts)
    sources/    table schemas, readers and table writers
    operators/  reusable DataFrame -> DataFrame building blocks
    plans/      the reports, each a function of DataFrames and parameters
    streaming/  Structured Streaming versions of the daily reports
    jobs        one runnable function per report: (spark, tables_dir, **params)
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
