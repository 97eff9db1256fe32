"""Tests for the Feistel permutation and shard assignment."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

from tests.llm.corpus import EDGE_CASE_TEXTS, collect, documents, generate_text
from tillhouse.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tillhouse.operators.selection import union_all
from tillhouse.session import overridden

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((n // 2, generate_text(n, 3)) for n in range(20, 220)),
]
ROWS += [
    (None, "a"),
    (None, "b"),
    (5, "again"),
    (5, "again"),
    (-1, generate_text(0, 100_000)),
]


def test_permutation_is_bijective_and_invertible_across_sizes(spark):
    def round_trip(size: int, start: int = 0):
        permutation = FeistelPermutation(size, seed=3)
        permuted_df = spark.range(start, size, 1, 1).withColumn(
            "place", permutation.apply(col("id"))
        )
        return permuted_df.select(
            lit(size).alias("size"),
            "*",
            permutation.invert(permuted_df.place).alias("back"),
        )

    sizes = (1, 2, 3, 5, 16, 17, 1025)
    large_size = 10**12 + 1
    rows = union_all(
        [*map(round_trip, sizes), round_trip(large_size, large_size - 50)]
    ).collect()
    assert all(row.back == row.id and 0 <= row.place < row.size for row in rows)
    for size in sizes:
        assert sorted(row.place for row in rows if row.size == size) == list(
            range(size)
        )
    low_id_positions = [row.place for row in rows if row.size == 1025 and row.id < 200]
    assert 70 < sum(position < 512 for position in low_id_positions) < 130


def test_shards_are_balanced_contiguous_and_deterministic(spark):
    def get_assignments(rows, seed: int = 0) -> dict:
        sharded_df = assign_shards(
            documents(spark, rows).selectExpr("*", "'old' AS slot"), 24, seed=seed
        )
        return {
            (row["shard"], row["slot"]): (row["doc_id"], row["text"])
            for row in collect(sharded_df)
        }

    baseline = get_assignments(ROWS)
    assert set(baseline) == {(n % 24, n // 24) for n in range(len(ROWS))}
    assert Counter(baseline.values()) == Counter(ROWS)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert get_assignments(ROWS[::-1]) == baseline
    assert get_assignments(ROWS, seed=1) != baseline


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, ROWS).select("doc_id", "text"), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(3):
        slots = pq.read_table(tmp_path / "shards" / f"shard={shard}")[
            "slot"
        ].to_pylist()
        assert slots == list(range(len(ROWS[shard::3])))
