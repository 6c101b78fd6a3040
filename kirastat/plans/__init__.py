"""Named jobs over a folder of input tables.

Every job is a function ``job(spark, data_dir) -> DataFrame``. Where a job's
result can be stated in SQL, the module holds that statement as a constant
named after what it computes; it reads the input tables as views under their
table names.
"""
