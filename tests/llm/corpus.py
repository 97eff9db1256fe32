"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Force large-table plans on small tables: disable auto broadcast and treat 20-row keys as hot keys.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.tillhouse.hotKeyRows": "20",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "İK ß ǅ \U0001f600 é\N{NO-BREAK SPACE}x \0",
    "a b\r\nc",
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "rank",
        "number",
        "key",
        "hash",
        "lines",
        "line_no",
        "document",
        "label",
        "count",
    ),
    *(
        "_key",
        "_VALUE",
        "_salt",
        "_result",
        "_position",
        "_range",
        "_index",
        "_best",
        "a.b`c",
    ),
)

_SYLLABLES = "ba de fi go ku la me ni po ra su te vi wo za é ü".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of nonsense words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) plus ``CONFLICTING_COLUMNS``."""
    return create_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (page_id, url, html) plus ``CONFLICTING_COLUMNS``."""
    return create_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def create_df(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    df = spark.createDataFrame(table).coalesce(3)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, dropping ``CONFLICTING_COLUMNS`` and asserting they are unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    rows = df.toArrow().to_pylist()
    assert all(row.pop(name) == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
