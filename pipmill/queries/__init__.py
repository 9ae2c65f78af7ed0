"""Predefined queries over an archive's tables. Each is a function of ``(spark, data_dir)``.

A query that runs a job, stream or model writes to a new directory under ``spark.checkpoint.dir``
and returns the stored output. Call the job directly to choose the output directory.
"""
