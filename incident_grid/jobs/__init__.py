"""Runnable jobs: each takes ``(spark, data_dir)``, reads the input tables of
that folder and returns the job's result as a DataFrame.

Jobs whose result is meant to be kept write it below the session's shared
folder (``spark.checkpoint.dir``) and return the written table, so the
result is computed once and survives the loss of any executor.
"""
