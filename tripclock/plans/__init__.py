"""Batch jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new subdirectory of the shared
directory set by ``spark.checkpoint.dir``. Jobs that use the champion model prefer one that has been
promoted in ``out_dir`` to the one in the saved-model tables.
"""
