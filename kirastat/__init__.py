"""kirastat: rental price analytics and modelling on Apache Spark.

Operators are plain DataFrame-in, DataFrame-out functions (usable with
``df.transform``); ``kirastat.plans`` composes them into named jobs that read a
folder of Parquet tables.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
