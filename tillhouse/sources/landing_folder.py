"""Streaming file source for a landing folder."""

from pyspark.sql import DataFrame, SparkSession

# By default Spark skips files more than a week older than the newest one it has seen, and a
# moved or restored file keeps its original modification time.
_MAX_FILE_AGE = "365000d"


def watch_folder(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: str,
    **options: str | int
) -> DataFrame:
    """Stream files under ``folder`` recursively, reading each once regardless of its age."""
    reader = spark.readStream.options(
        recursiveFileLookup="true", maxFileAge=_MAX_FILE_AGE, **options
    )
    return reader.load(folder, file_format, schema)
