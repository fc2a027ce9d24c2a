"""Archives kept as a folder of JSON files, one response's offer array per file.

The reader turns such a folder into the ``(file_name, content)`` rows the
archive operators take, so an existing archive can be scanned, checked and
replayed without first loading it into a table.  Each file is read whole;
names ending in ``.json.tmp`` (unfinished uploads) are read too, and the
operators skip them by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_archive_folder(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """One row per file under ``path``: its base name and its whole text."""
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content"))
