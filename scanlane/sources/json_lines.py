"""Reader for folders of JSON Lines files with one request body per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

# Folders are named by date, either as `2025-03-31` or as `received_day=2025-03-31`.
_DATED_FOLDER_PATTERN = r"[/=]([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*\z"


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file`, `received_day` and raw text (`line`) of every non-blank line.

    The files are read as text, so a malformed line cannot affect the parsing of adjacent lines.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    file_path = col("_metadata.file_path")
    return lines.filter(col("value").rlike(r"[^ \t]")).select(
        file_path.alias("file"),
        regexp_extract(file_path, _DATED_FOLDER_PATTERN, 1)
        .try_cast("date")
        .alias("received_day"),
        col("value").alias("line"),
    )
