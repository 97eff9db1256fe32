"""Lookup joins for large, skewed tables, and prefilters to join small batches to large tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillhouse.operators.skew import HotKeys, shuffle_partitions
from tillhouse.runtime.scratch import materialize

# One 8-byte hash per row: at most 32 MB of keys.
MAX_BROADCAST_HASHES = 4_000_000
# Above this many keys, broadcast a Bloom filter instead of individual hashes; see Sieve.
MAX_LISTED_HASHES = 100_000
# With four bits set per key, this many keys per word gives a false positive rate of about 1 in 60.
_KEYS_PER_WORD = 6


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    salt_by: Sequence[str],
    how: str = "inner",
    then: Callable[
        [DataFrame, Sequence[str]], DataFrame
    ] = lambda joined_df, salt_cols: joined_df,
) -> DataFrame:
    """Inner- or left-join ``rows`` to ``lookup_df``, which must have at most one row per key.

    The lookup may grow with the data, so it gets no broadcast hint: Spark broadcasts it only while
    it is small enough. To avoid skew beyond that size, rows whose first key is hot are salted by
    the hash of ``salt_by``, and only the few matching lookup rows are replicated to every salt.

    ``then`` transforms the joined rows and also receives the salt column, if any. It can reuse the
    join's shuffle by including the salt and the join keys in its grouping columns.
    """
    first_key = keys[0]
    if first_key not in hot:
        return then(rows.join(lookup_df, list(keys), how), [])
    salt_count = hot.salt_count(
        first_key, col(first_key), shuffle_partitions(rows.sparkSession)
    )
    salted_df = rows.withColumn("_salt", pmod(F.hash(*salt_by), salt_count))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return then(salted_df.join(replicated_df, [*keys, "_salt"], how), ["_salt"]).drop(
        "_salt"
    )


def replicate_lookup_per_task(
    rows: DataFrame, lookup_df: DataFrame, key: str, task_col: str, task_count: int
) -> DataFrame:
    """Replicate each lookup row once to every task whose ``rows`` reference its ``key``.

    ``lookup_df`` must be unique on ``key``. Rows partitioned by ``task_col`` can join any number of
    such lookups, on the task and the key, without another shuffle. No task receives more lookup
    rows than it has input rows.
    """
    # Use a bitmap with one bit per task; collect_set would make Spark sort all rows by key.
    task_bitmaps_df = rows.groupBy(key, expr(f"{task_col} & ~63").alias("_first")).agg(
        expr(f"bit_or(shiftleft(1L, {task_col} & 63)) AS _bits")
    )
    replicated_df = (
        lookup_df.join(task_bitmaps_df, key)
        .withColumn("_place", expr(f"explode(sequence(0, {min(task_count, 64) - 1}))"))
        .filter("getbit(_bits, _place) = 1")
        .select(*lookup_df.columns, expr("_first + _place").alias(task_col))
    )
    return replicated_df.repartitionById(task_count, task_col).hint("shuffle_hash")


def flag_matched_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    flag_col: str,
    hot: HotKeys,
    salt_by: Sequence[str],
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows with a match in ``lookup_df`` (unique on ``key``)."""
    lookup_keys_df = lookup_df.selectExpr(key, f"true AS {flag_col}")
    joined_df = lookup_join(rows, lookup_keys_df, [key], hot, salt_by, "left")
    return joined_df.withColumn(flag_col, expr(f"{flag_col} IS NOT NULL"))


@dataclass(frozen=True)
class Batch:
    """An incremental batch, materialised once and counted, to compare with much larger tables."""

    rows: DataFrame
    count: int
    tallies: Mapping[str, Any]

    @classmethod
    def hold(
        cls, rows: DataFrame, spark: SparkSession | None = None, **tallies: str
    ) -> "Batch":
        """Materialise ``rows``, computing the row count and the SQL aggregates in ``tallies``."""
        observation = Observation()
        aggregates = {"count": "count(*)", **tallies}
        metric_exprs = (expr(f"{sql} AS {name}") for name, sql in aggregates.items())
        materialized_df = materialize(
            rows.observe(observation, *metric_exprs), spark, compact=True
        )
        metrics = observation.get
        return cls(materialized_df, metrics.pop("count"), metrics)

    def renamed(self, columns: Sequence[str], new_names: Sequence[str]) -> "Batch":
        """Select ``columns`` from the batch and rename them to match another table."""
        return Batch(
            self.rows.select(*columns).toDF(*new_names), self.count, self.tallies
        )

    def near(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return all rows of ``df`` whose keys are in the batch, plus possible false positives.

        For a small batch, the key hashes are broadcast and ``df`` is filtered map-side, so the
        exact join that follows does not shuffle the whole table. For a larger batch, ``df`` is
        returned unfiltered.
        """
        return self._sift(df, keys, "left_semi") if self._is_small else df

    def far(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` that :meth:`near` excludes."""
        return (
            self._sift(df, keys, "left_anti") if self._is_small else df.filter("false")
        )

    @property
    def _is_small(self) -> bool:
        return self.count <= MAX_BROADCAST_HASHES * _KEYS_PER_WORD

    def _sift(self, df: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        hashes = self.rows.select(xxhash64(*keys).alias("_hash"))
        if self.count > MAX_LISTED_HASHES:
            bloom_filter = Sieve(hashes, self.count, keys)
            return bloom_filter.near(df) if how == "left_semi" else bloom_filter.far(df)
        return df.join(
            broadcast(hashes.distinct()), xxhash64(*keys) == col("_hash"), how
        )


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter that splits tables map-side by whether their ``keys`` may be in a given set.

    ``hashes`` holds the ``xxhash64`` of each of the ``count`` keys as ``_hash``. The filter is
    broadcast and capped in size; exceeding its capacity only raises the false positive rate. Rows
    with equal keys always get the same result, in any table.
    """

    hashes: DataFrame
    count: int
    keys: Sequence[str]

    @classmethod
    def hold(cls, hashes: DataFrame, keys: Sequence[str]) -> "Sieve":
        """Materialise ``hashes`` once so the filter can be reused across tables."""
        batch = Batch.hold(hashes)
        return cls(batch.rows, batch.count, keys)

    def near(self, df: DataFrame) -> DataFrame:
        """Return all rows of ``df`` with a matching key, plus a few false positives."""
        return self._sift(df, "= 0")

    def far(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that :meth:`near` excludes."""
        return self._sift(df, "!= 0")

    def _sift(self, df: DataFrame, missing_bits_condition: str) -> DataFrame:
        word_count = min(self.count // _KEYS_PER_WORD, MAX_BROADCAST_HASHES) + 1
        word_index = expr(f"pmod(shiftright(_hash, 24), {word_count})")
        bit_positions = (
            f"int(shiftright(_hash, {shift}) & 63)" for shift in (0, 6, 12, 18)
        )
        bitmask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        bloom_words_df = self.hashes.groupBy(word_index.alias("_word")).agg(
            expr(f"bit_or({bitmask}) AS _bits")
        )
        return (
            df.withColumn("_hash", xxhash64(*self.keys))
            .join(broadcast(bloom_words_df), word_index == col("_word"), "left")
            .filter(f"(({bitmask}) & ~coalesce(_bits, 0L)) {missing_bits_condition}")
            .drop("_hash", "_word", "_bits")
        )
