"""crmscope: customer analytics on Spark.

Revenue, churn, segmentation, engagement and insight jobs for a CRM star schema
(customers, transactions, engagement events, monthly usage, raw CSV extracts),
written as Spark SQL / DataFrame / MLlib plans so that the same code runs on a
laptop and on a cluster.

Layout:

- ``sources``   table readers, the CSV-extract line parser and table sinks
- ``functions`` column expressions (net revenue, quarter labels, text tidying, codes)
- ``operators`` reusable DataFrame -> DataFrame steps (dedup, profiling, windows,
                sampling, encoding, metrics, clustering, explanations)
- ``plans``     the named jobs, each a function of ``(spark, data_dir)``
- ``streaming`` Structured Streaming versions of the load-order jobs
"""

__version__ = "0.1.0"
