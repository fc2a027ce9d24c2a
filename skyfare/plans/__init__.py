"""Jobs over a table folder: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds the tables as ``<name>.parquet``.  Jobs that write
(archives, exports, ingest, outboxes, streams) put their output in a fresh
folder under the session's shared ``spark.checkpoint.dir``.
"""
