"""Deterministic corpus shuffling and sharding using only DataFrame functions.

Each row gets a global row number, which a keyed permutation maps to a shuffled position. Positions
are assigned to shards round-robin, so the shard and slot can be computed directly from the row
number, and vice versa.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.sql import identifier
from tillhouse.llm.frames import let, unique_column_name
from tillhouse.operators.numbering import add_global_row_number


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of the integers 0 to ``size - 1``, determined by ``seed``.

    A Feistel network permutes a domain of ``size`` rounded up to a perfect square. Out-of-range
    results are permuted again until they are in range, a technique known as cycle walking
    (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
    """

    size: int
    seed: int = 0
    passes: int = 8

    def apply(self, index: Column) -> Column:
        """Return the permuted position of ``index``."""
        return self._walk(index.cast("long"), self._encipher)

    def invert(self, position: Column) -> Column:
        """Return the original index that maps to ``position``."""
        return self._walk(position.cast("long"), self._decipher)

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.size - 1, 0)) + 1

    def _walk(self, start: Column, permute: Callable[[Column], Column]) -> Column:
        # Cycle walking never revisits an out-of-range value, so their count bounds the iterations.
        max_steps = self._side**2 - self.size

        def apply_if_out_of_range(
            value: Column, func: Callable[[Column], Column]
        ) -> Column:
            return when(value < self.size, value).otherwise(func(value))

        def cycle_walk(value: Column) -> Column:
            steps = array_repeat(value, max_steps)
            return aggregate(
                steps, value, lambda acc, _: apply_if_out_of_range(acc, permute)
            )

        return let(
            permute(start), lambda value: apply_if_out_of_range(value, cycle_walk)
        )

    def _encipher(self, value: Column) -> Column:
        radix = self._side

        def apply_round(state: Column, round_index: Column) -> Column:
            left = _integer_divide(state, radix)
            right = state % radix
            return right * radix + (left + self._scramble(right, round_index)) % radix

        return aggregate(sequence(lit(1), lit(self.passes)), value, apply_round)

    def _decipher(self, value: Column) -> Column:
        radix = self._side

        def invert_round(state: Column, round_index: Column) -> Column:
            left = _integer_divide(state, radix)
            right = state % radix
            return (
                pmod(right - self._scramble(left, round_index), lit(radix)) * radix
                + left
            )

        return aggregate(sequence(lit(self.passes), lit(1)), value, invert_round)

    def _scramble(self, half: Column, round_index: Column) -> Column:
        return pmod(
            xxhash64(lit(self.seed).cast("long"), round_index, half), lit(self._side)
        )


def assign_shards(
    df: DataFrame, n_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its contiguous zero-based index in that shard.

    Shard sizes differ by at most one row. Assignments are deterministic for a given input and
    ``seed``, regardless of partitioning: rows are numbered by the ``order_by`` columns, nulls
    first, with a hash of the full row as the tiebreaker. Text content has no other effect, and
    duplicate rows get distinct positions. Empty input produces empty output. Existing ``shard``
    and ``slot`` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    row_struct = struct("*")
    sort_key = struct(*map(identifier, order_by), xxhash64(row_struct.cast("string")))
    packed = df.select(row_struct.alias("row"), sort_key.alias("rank"))
    numbered = add_global_row_number(packed, ["rank"], "number", after=-1)
    permutation = FeistelPermutation(numbered.count(), seed)

    position_col = unique_column_name(df, "position")
    return (
        numbered.select("row.*", permutation.apply(col("number")).alias(position_col))
        .withColumn("shard", (col(position_col) % n_shards).cast("int"))
        .withColumn("slot", _integer_divide(col(position_col), n_shards))
        .drop(position_col)
    )


def write_shards(df: DataFrame, output_dir: str, rows_per_task: int = 100_000) -> None:
    """Write rows with ``shard`` and ``slot`` columns to a new directory, partitioned by shard.

    Large shards are written by multiple tasks, and each file is sorted by ascending slot.
    """
    repartitioned = df.repartition("shard", _integer_divide(col("slot"), rows_per_task))
    repartitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
