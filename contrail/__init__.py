"""Flight-operations and weather analytics on Spark.

Subpackages: ``functions`` (column functions), ``sources`` (readers and writers),
``operators`` (DataFrame-to-DataFrame building blocks), ``plans`` (end-to-end jobs of
``(spark, base_dir)``) and ``streaming`` (Structured Streaming jobs).
"""
