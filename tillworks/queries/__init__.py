"""Predefined queries over a folder of Parquet tables, each called as `query(spark, data_dir)`.

A query binds an operator or a job to the folder's tables and to the dates in `parameters`. Jobs
write their output under `spark.checkpoint.dir`, then read it back and return it. To use other
dates or output folders, call the operator or job directly.
"""
