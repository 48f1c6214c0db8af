"""Jobs: read the input tables of a data folder, run operators, write outputs.

Each job is a function ``(spark, data_dir) -> DataFrame`` over the tables
stored as ``<data_dir>/<table>.parquet``.  Jobs that must leave a table behind
write it to a fresh folder under the shared folder of ``spark.checkpoint.dir``
and return what they wrote, read back.
"""
