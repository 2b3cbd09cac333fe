"""End-to-end jobs. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables. Jobs that write output accept ``output_dir``, which defaults
to a new directory under ``spark.checkpoint.dir``. Scoring jobs accept ``artifact_dir``, the directory
of the saved ranker, which defaults to ``data_dir``.
"""
