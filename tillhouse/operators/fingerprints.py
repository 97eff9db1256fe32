"""Hash-based prefilters that find the few rows of a large table that need an exact comparison.

A key hash collision only causes an unnecessary comparison. Rows are treated as equal if both their
key hashes and content hashes match; the probability of missing a changed row is 1 in 2^64.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from tillhouse.operators.joins import Sieve

# Number of consecutive positions covered by one checksum.
_CHECKSUM_BLOCK_SIZE = 4096


def find_duplicate_key_hashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``_hash`` of every key that occurs in more than one row."""
    counts_df = df.groupBy(xxhash64(*keys).alias("_hash")).count()
    return counts_df.filter("count > 1").select("_hash")


def build_duplicate_key_filter(df: DataFrame, keys: Sequence[str]) -> Sieve:
    """Build a Bloom filter of duplicate keys. Any row it rejects has a unique key."""
    return Sieve.hold(find_duplicate_key_hashes(df, keys), keys)


def find_changed_key_hashes(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    compared: Sequence[str] = (),
) -> DataFrame:
    """Return each key's ``_hash`` unless it has one row per side with equal ``compared`` values."""
    return (
        _union_with_sign(before, after, [*keys, *compared])
        .groupBy(xxhash64(*keys).alias("_hash"))
        .agg(
            expr("bit_xor(_content) = 0 AND sum(_sign) = 0 AND count(*) = 2 AS settled")
        )
        .filter("NOT settled")
        .select("_hash")
    )


def count_rows_in_changed_blocks(
    before: DataFrame, after: DataFrame, columns: Sequence[str], position_col: str
) -> tuple[int, int]:
    """Count each side's rows in the blocks of ``position_col`` where ``columns`` differ.

    Both counts are 0 for identical tables. Only one checksum per block and task is shuffled.
    """
    # Sum the high and low 32 bits of the hash separately to avoid overflow.
    checksum_terms = ("1", "shiftright(_content, 32)", f"(_content & {2**32 - 1})")
    mismatch_sql = " OR ".join(f"sum(_sign * {term}) != 0" for term in checksum_terms)
    before_count, after_count = (
        _union_with_sign(before, after, columns)
        .groupBy(expr(f"{position_col} div {_CHECKSUM_BLOCK_SIZE}"))
        .agg(
            expr(f"{mismatch_sql} AS differs"),
            expr("count_if(_sign < 0) AS old"),
            expr("count_if(_sign > 0) AS new"),
        )
        .filter("differs")
        .agg(F.sum("old"), F.sum("new"))
        .first()
    )
    return before_count or 0, after_count or 0


def _union_with_sign(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union both sides, adding a ``_sign`` (-1 for before, 1 for after) and a ``_content`` hash."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    before_df = before.selectExpr(*columns, "-1 AS _sign")
    after_df = after.selectExpr(*columns, "1 AS _sign")
    return before_df.unionByName(after_df).selectExpr(
        "*", f"xxhash64({hash_inputs}) AS _content"
    )
