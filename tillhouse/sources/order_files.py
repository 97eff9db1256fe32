"""Readers for order CSV files delivered by partners, each with its own header.

Spark's CSV reader applies one column order to all files, so these are read as text lines and
joined to their own file's header. Files remain splittable because no record spans multiple lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id

from tillhouse.functions.formats import csv_fields
from tillhouse.functions.text import as_delivered, strip_carriage_return
from tillhouse.model import ORDER_FIELDS
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.skew import find_hot_keys
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.landing_folder import watch_folder

LINE_SCHEMA = "line_no bigint, file_name string, line_text string"
_BOM = "\N{BYTE ORDER MARK}"


def read_order_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive of delivered order files, with one row per text line."""
    return spark.read.schema(LINE_SCHEMA).parquet(f"{folder}/order_csv_lines.parquet")


def watch_order_files(
    spark: SparkSession, folder: str, max_batch_bytes: int = 2**33
) -> DataFrame:
    """Stream the lines of files that arrive in a landing folder or its subfolders.

    A micro-batch contains whole files, up to ``max_batch_bytes`` unless a single file is larger.
    """
    options = {"lineSep": "\n", "maxBytesPerTrigger": max_batch_bytes}
    return watch_folder(spark, folder, "text", "value string", **options).select(
        expr("_metadata.file_path AS file_path"),
        expr("url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"),
        expr("_metadata.file_block_start AS split_start"),
        strip_carriage_return("value").alias("line_text"),
    )


def number_file_lines(batch: DataFrame, spark: SparkSession) -> DataFrame:
    """Add a per-file ``line_no`` to a micro-batch from :func:`watch_order_files`.

    Each task reads its file split in order, so only a running total of split sizes is needed.
    """
    lines = materialize(batch.withColumn("_read", monotonically_increasing_id()), spark)
    split_key = ["file_path", "split_start"]
    running_total = "sum(size) OVER (PARTITION BY file_path ORDER BY split_start)"
    offsets = (
        lines.groupBy(*split_key)
        .agg(expr("count(*) AS size"), expr("max(_read) AS last_read"))
        .selectExpr(*split_key, f"{running_total} - last_read AS _shift")
    )
    return lines.join(offsets, split_key).selectExpr(
        "_read + _shift AS line_no", "file_path", "file_name", "line_text"
    )


def parse_order_files(lines: DataFrame, file_key: str = "file_name") -> DataFrame:
    """Parse lines into records with the input columns, ``malformed`` and the seven order fields.

    The line with the lowest ``line_no`` for each ``file_key`` is the header. Columns are matched
    by exact name; missing columns and missing trailing fields are null. A record with invalid
    quoting or more fields than its header is flagged as malformed, and all its order fields are
    null. Empty lines are skipped.
    """
    index_exprs = (
        f"nullif(int(array_position(names, '{c}')), 0) - 1 AS {c}" for c in ORDER_FIELDS
    )
    headers = (
        lines.groupBy(file_key)
        .agg(
            expr("min(line_no) AS line_no"),
            expr(
                f"regexp_replace(min_by(line_text, line_no), '^{_BOM}', '') AS header"
            ),
        )
        .withColumn("names", csv_fields("header"))
        .selectExpr(
            file_key,
            "line_no AS _header_line",
            "coalesce(array_size(names), 0) AS _width",
            f"struct({', '.join(index_exprs)}) AS _places",
        )
    )
    fields = {
        c: expr(f"if(malformed, NULL, get(_fields, _places.{c}))") for c in ORDER_FIELDS
    }
    return (
        lookup_join(
            lines, headers, [file_key], find_hot_keys(lines, [file_key]), ["line_no"]
        )
        .filter("line_no != _header_line AND line_text != ''")
        .withColumn("_fields", csv_fields("line_text"))
        .withColumn("malformed", expr("coalesce(array_size(_fields) > _width, true)"))
        .withColumns(fields)
        .select(
            *lines.columns,
            "malformed",
            *(as_delivered(c).alias(c) for c in ORDER_FIELDS),
        )
    )
