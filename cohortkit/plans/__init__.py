"""The named jobs. Each is ``job(spark, data_dir, out_dir=None, ...) -> DataFrame``.

``data_dir`` holds the line tables as ``<name>.parquet``. Jobs that publish files write them
under ``out_dir``, a new folder; by default a fresh folder under ``spark.checkpoint.dir``.
"""
