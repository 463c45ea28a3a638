"""Runnable jobs: each takes a Spark session and the folder holding the
tables (``<folder>/<name>.parquet``) and returns its result as a DataFrame.

The jobs run at the tables' snapshot time by default (``config.SAMPLE_RUN``);
every one accepts another ``RunConfig``. Jobs that change tables work on a
fresh price book under the session's ``spark.checkpoint.dir`` and never write
into the input folder.
"""
