"""Strict, parallel reader for CSV snapshots, including those with multiline fields.

Spark's built-in reader processes a multiline file in a single task and silently consumes the rest
of the file after an unclosed quote. A load deletes rows that are missing from its snapshot, so
this reader rejects malformed files instead.

Files are read as splittable text. A line with an odd number of quotes opens or closes a quoted
field. A running count of these lines, within each split and then across splits, determines which
lines belong to the same record.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.formats import (
    has_unquoted_line_break,
    csv_fields,
    ends_inside_quotes,
    toggles_quoting,
)
from tillhouse.functions.text import strip_carriage_return
from tillhouse.operators.joins import Batch
from tillhouse.operators.numbering import add_global_row_number
from tillhouse.runtime.scratch import materialize

# Records spanning more lines than this are assumed to come from stray quotes and are rejected.
MAX_RECORD_LINES = 100_000
MAX_RECORDS_IN_ERROR = 5

_SPLIT_KEY = ["file", "split_start"]


class MalformedSnapshot(ValueError):
    """A CSV file cannot be parsed unambiguously. ``records`` holds (file, line, text) samples."""

    def __init__(self, message: str, records: Sequence[tuple[str, int, str]] = ()):
        self.records = list(records)
        details = "".join(
            f"\n  {file}, line {line}: {text!r}" for file, line, text in records
        )
        super().__init__(message + details)


def read_csv_snapshot(
    spark: SparkSession, path: str, cells: Sequence[str]
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header.

    Returns ``line_no`` and the string columns named in ``cells``, matched by header name. If the
    source has no ``line_no`` column, records are numbered by file name and position in the file.
    Empty fields and missing trailing fields are null. Invalid quoting or extra fields raise
    :class:`MalformedSnapshot`.
    """
    header_text, line_end = _read_header(spark, path)
    header_df = spark.range(1).select(lit(header_text).alias("text"))
    header = header_df.select(csv_fields("text")).first()[0] or []
    if missing_columns := [name for name in cells if name not in header]:
        raise MalformedSnapshot(f"{path} has no column {', '.join(missing_columns)}")

    columns = [name for name in ("line_no", *cells) if name in header]
    header_mismatch = (col("line") == 1) & (col("fields") != lit(header))
    is_malformed = (
        col("fields").isNull() | (size("fields") > len(header)) | header_mismatch
    )
    parsed = Batch.hold(
        _read_records(spark, path, line_end)
        .withColumn("text", strip_carriage_return("text"))
        .filter("text != '' OR line = 1")
        .withColumn("fields", csv_fields("text"))
        .select(
            "file",
            "line",
            when(is_malformed, col("text")).alias("text"),
            *(
                expr(f"nullif(get(fields, {header.index(c)}), '') AS {c}")
                for c in columns
            ),
        ),
        malformed="count(text)",
    )
    if malformed_count := parsed.tallies["malformed"]:
        message = f"{malformed_count} records are badly quoted or do not fit the header"
        _raise_if_malformed(parsed.rows.filter("text IS NOT NULL"), message)
    records = parsed.rows.filter("line > 1")
    if "line_no" not in header:
        records = add_global_row_number(records, ["file", "line"], "line_no")
    return records.selectExpr("bigint(line_no) AS line_no", *cells)


def _read_header(spark: SparkSession, path: str) -> tuple[str, str]:
    """Return the header line and the detected line separator."""
    first_row = (
        spark.read.text(path, lineSep="\n").selectExpr("left(value, 1000000)").first()
    )
    header, _, rest = (first_row[0] if first_row else "").partition("\r")
    return header, "\r" if rest else "\n"


def _read_records(spark: SparkSession, path: str, line_end: str) -> DataFrame:
    """Return the ``file``, starting ``line`` and ``text`` of each record, including headers."""
    lines = Batch.hold(
        spark.read.text(path, lineSep=line_end).select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("read"),
            toggles_quoting("value").cast("int").alias("toggles"),
            ends_inside_quotes("value").alias("opens"),
            col("value").alias("text"),
        ),
        opening="count(if(opens, 1, NULL))",
    )
    file_window = "OVER (PARTITION BY file ORDER BY split_start)"
    offsets = materialize(
        lines.rows.groupBy(*_SPLIT_KEY)
        .agg(
            *map(
                expr,
                ("count(*) AS size", "max(read) AS last", "sum(toggles) AS toggles"),
            )
        )
        .selectExpr(
            *_SPLIT_KEY,
            f"sum(size) {file_window} - last AS shift",
            f"sum(toggles) {file_window} - toggles AS toggled_earlier",
        )
    )
    numbered = lines.rows.join(offsets, _SPLIT_KEY).withColumn(
        "line", expr("read + shift")
    )
    if not lines.tallies["opening"]:
        return numbered.select("file", "line", "text")

    running_sum = "sum(toggles) OVER (PARTITION BY file, split_start ORDER BY read)"
    with_toggle_counts = materialize(
        numbered.selectExpr(
            "file",
            "line",
            "text",
            "toggles",
            f"toggled_earlier + {running_sum} - toggles AS toggled",
        ),
        compact=True,
    )
    is_multiline = expr("toggles = 1 OR toggled % 2 = 1")
    single_line = with_toggle_counts.filter(~is_multiline).select(
        "file", "line", "text"
    )
    return single_line.unionByName(
        _merge_multiline_records(with_toggle_counts.filter(is_multiline), line_end)
    )


def _merge_multiline_records(lines: DataFrame, line_end: str) -> DataFrame:
    """Reassemble multiline records. Each must have one opening line and one closing line."""
    grouped = lines.groupBy("file", expr("toggled div 2 AS record"))
    first_line = expr("min(line) AS line")
    is_closed = expr(f"sum(toggles) = 2 AND count(*) <= {MAX_RECORD_LINES} AS closes")
    quote_checks = grouped.agg(
        first_line, expr("min_by(text, line) AS text"), is_closed
    )
    _raise_if_malformed(
        quote_checks.filter("NOT closes"), "a quote is opened and not closed"
    )

    sorted_lines = sort_array(collect_list(struct("line", "text")))["text"]
    merged = materialize(
        grouped.agg(first_line, array_join(sorted_lines, line_end).alias("text"))
    )
    _raise_if_malformed(
        merged.filter(has_unquoted_line_break("text")),
        "a stray quote leaves open where a record ends",
    )
    return merged.drop("record")


def _raise_if_malformed(records: DataFrame, message: str) -> None:
    """Raise :class:`MalformedSnapshot` with the first few ``records``, if there are any."""
    preview = records.selectExpr("file", "line", "left(text, 200)").orderBy(
        "file", "line"
    )
    if examples := preview.take(MAX_RECORDS_IN_ERROR):
        raise MalformedSnapshot(message, [tuple(example) for example in examples])
