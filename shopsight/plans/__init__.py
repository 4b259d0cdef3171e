"""Whole jobs: read the raw tables, run operators, publish results.

Every public function here takes ``(spark, source_dir)``, where
``source_dir`` holds the raw tables as ``<name>.parquet``, and returns the
job's result as a DataFrame.  Jobs that publish tables write them under
the session's shared checkpoint folder (``spark.checkpoint.dir``).
"""
