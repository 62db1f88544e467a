"""shopsight: web-shop analytics and table upkeep on Apache Spark.

Reports live in ``shopsight.plans`` (one module per analysis area), reusable
DataFrame operators in ``shopsight.operators``, column helpers in
``shopsight.functions``, table access and extract parsing in ``shopsight.sources``,
table jobs in ``shopsight.upkeep`` and streaming ingestion in ``shopsight.streaming``.
Every report is a function of (spark, data_folder, **params) returning a lazy
DataFrame.
"""

__version__ = "0.1.0"
