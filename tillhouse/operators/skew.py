"""Detect hot keys: values with too many rows for a single task.

Operators use hot keys only to decide how rows are partitioned. Their results do not depend on
which keys are classified as hot, so sampling is sufficient.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, when, xxhash64

from tillhouse.functions.sql import identifier, literal

HOT_KEY_ROWS_SETTING = "spark.tillhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
_SAMPLED_ROWS_PER_HOT_KEY = 100


@dataclass(frozen=True)
class HotKeys:
    """Hot key hashes per column, each mapped to its share of the rows.

    Null is treated like any other value.
    """

    hashes: Mapping[str, Mapping[int, float]] = field(default_factory=dict)

    def __contains__(self, column: str) -> bool:
        return column in self.hashes

    def test(self, column: str) -> Column:
        """Return a non-null predicate that is true where ``column`` holds a hot key."""
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.hashes[column])
        return expr(f"xxhash64({identifier(column)}) IN ({hashes})")

    def salt_count(self, column: str, key: Column, num_partitions: int) -> Column:
        """Return the number of salt buckets for ``key``, a value of ``column``; 1 unless it is hot.

        The count scales with the key's share of the rows, so all hot keys combined have only a few
        buckets per partition.
        """
        shares = self.hashes[column]
        salt_counts = (
            math.ceil(min(16 * share, 4) * num_partitions) for share in shares.values()
        )
        counts_by_hash = expr(
            f"map({', '.join(f'{h}L, {n}' for h, n in zip(shares, salt_counts))})"
        )
        return when(
            xxhash64(key).isin(*shares), counts_by_hash[xxhash64(key)]
        ).otherwise(1)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], normalise: Callable[[str], Column] = col
) -> HotKeys:
    """Sample ``columns`` in one pass and return their hot keys after applying ``normalise``.

    A key is hot if it has at least ``spark.tillhouse.hotKeyRows`` rows and would fill half of
    an average shuffle partition by itself. Each column therefore has at most two hot keys per
    partition, which bounds the number of hashes collected to the driver.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    hashes_sql = ", ".join(
        f"{literal(name)}, xxhash64({identifier(name)})" for name in columns
    )
    # Every row emits a sentinel entry with an empty name, whose count is the sample size.
    stack_sql = f"stack({len(columns) + 1}, '', 0L, {hashes_sql}) AS (name, hash)"
    top_counts = (
        df.sample(fraction=fraction, seed=0)
        .select(*(normalise(name).alias(name) for name in columns))
        .selectExpr(stack_sql)
        .groupBy("name", "hash")
        .count()
        .filter(f"count >= {min_rows * fraction}")
        .orderBy(desc("count"))
        .take(1 + 2 * shuffle_partitions(spark) * len(columns))
    )
    if not top_counts:
        return HotKeys()
    sample_size = top_counts[0]["count"]
    hot_threshold = sample_size / (2 * shuffle_partitions(spark))
    hashes: dict[str, dict[int, float]] = {}
    for name, key_hash, count in top_counts:
        if name and count >= hot_threshold:
            hashes.setdefault(name, {})[key_hash] = count / sample_size
    return HotKeys(hashes)
