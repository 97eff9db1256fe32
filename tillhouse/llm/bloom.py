"""Blocked Bloom filters built in parallel by Spark and stored as a table of pages.

All bits for a key fall in one 64-bit block, so a probe reads one word of memory. No task holds the
entire filter during the build, so its size can scale with the number of keys.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    call_function,
    col,
    get,
    lit,
    pmod,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from tillhouse.llm.frames import join_lookup
from tillhouse.llm.tasks import ship_library
from tillhouse.runtime.scratch import materialize

# These settings give a false positive rate of about 0.5%.
BITS_PER_KEY = 16
BITS_SET_PER_KEY = 6

BLOCKS_PER_PAGE = 1024
PAGE_BYTES = 8 * BLOCKS_PER_PAGE
MAX_BROADCAST_BYTES = 64 << 20


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over 64-bit hashes.

    ``pages`` holds the ``page`` number and ``bits`` of each page. Empty pages may be omitted.
    """

    pages: DataFrame
    n_pages: int

    @property
    def n_bytes(self) -> int:
        return self.n_pages * PAGE_BYTES

    def passing(
        self, df: DataFrame, salt_by: Column, max_broadcast_bytes: int
    ) -> DataFrame:
        """Return the rows whose ``hash`` may be in the filter.

        The filter is broadcast if it fits within ``max_broadcast_bytes``. Otherwise the join uses
        a shuffle, salting hot hashes with ``salt_by`` to spread their rows across tasks.
        """
        probe = _hash_to_block_mask(col("hash"), self.n_pages)
        page = call_function("div", probe.block, lit(BLOCKS_PER_PAGE))
        if self.n_bytes <= max_broadcast_bytes:
            joined = join_lookup(df, page, broadcast(self.pages), "bits")
        else:
            joined = join_lookup(df, page, self.pages, "bits", salt_by)
        block = get("bits", (probe.block % BLOCKS_PER_PAGE).cast("int"))
        return joined.filter(block.bitwiseAND(probe.mask) == probe.mask).drop("bits")

    def may_hold(self, hashes: Column) -> Column:
        """Broadcast the filter and check each hash in an array for possible membership."""
        if self.n_bytes > MAX_BROADCAST_BYTES:
            raise ValueError(
                f"a filter of {self.n_bytes} bytes is too large to broadcast"
            )
        pages = self.pages.toArrow()
        bits = np.zeros((self.n_pages, BLOCKS_PER_PAGE), np.int64)
        stored_blocks = pc.list_flatten(pages["bits"]).to_numpy()
        bits[pages["page"].to_numpy()] = stored_blocks.reshape(-1, BLOCKS_PER_PAGE)
        broadcast_bits = self.pages.sparkSession.sparkContext.broadcast(bits.ravel())

        @arrow_udf("array<boolean>")
        def might_contain(probes: pa.Array) -> pa.Array:
            blocks, masks = (field.to_numpy() for field in probes.flatten().flatten())
            offsets = probes.offsets.to_numpy()
            matches = broadcast_bits.value[blocks] & masks == masks
            return pa.ListArray.from_arrays(offsets - offsets[0], matches)

        # Mark the UDF nondeterministic so Spark does not inline it into loops that use its result.
        probe_udf = might_contain.asNondeterministic()
        return probe_udf(
            transform(hashes, lambda value: _hash_to_block_mask(value, self.n_pages))
        )


def build_filters(
    hashes: DataFrame, bits_per_key: float = BITS_PER_KEY, max_bytes: int | None = None
) -> tuple[BloomFilter, BloomFilter]:
    """Build Bloom filters for the ``hash`` values seen at least once and at least twice.

    Each task builds partial filters from its own hashes and emits only the blocks it touched. A bit
    is set in the second filter if two tasks, or two hashes in one task, set it in the first.
    Capping the size at ``max_bytes`` raises the false positive rate but causes no false negatives.
    """
    spark = hashes.sparkSession
    ship_library(spark)
    n_pages = math.ceil(hashes.count() * bits_per_key / (8 * PAGE_BYTES))
    n_pages = max(
        n_pages if max_bytes is None else min(n_pages, max_bytes // PAGE_BYTES), 1
    )
    bits_schema = "once array<long>, twice array<long>"
    pages = materialize(
        hashes.select(_hash_to_block_mask(col("hash"), n_pages).alias("probe"))
        .select("probe.*")
        .mapInArrow(
            _build_partial_pages, f"page long, blocks array<long>, {bits_schema}"
        )
        .groupBy("page")
        .applyInArrow(_merge_page, f"page long, {bits_schema}")
    )
    once, twice = (
        pages.select("page", col(name).alias("bits")) for name in ("once", "twice")
    )
    return BloomFilter(once, n_pages), BloomFilter(twice, n_pages)


def _hash_to_block_mask(value: Column, n_pages: int) -> Column:
    """Map a hash to its ``block`` index and its bit ``mask`` within that block."""
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(xxhash64(value), 6 * n).bitwiseAND(63)
        for n in range(BITS_SET_PER_KEY)
    )
    bits = (
        call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    return struct(
        pmod(value, lit(n_pages * BLOCKS_PER_PAGE)).alias("block"),
        reduce(lambda mask, bit: mask.bitwiseOR(bit), bits).alias("mask"),
    )


def _build_partial_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        masks = batch["mask"].to_numpy()
        merged = _merge_blocks(batch["block"].to_numpy(), masks, np.zeros_like(masks))
        pages, starts = np.unique(merged[0] // BLOCKS_PER_PAGE, return_index=True)
        offsets = np.append(starts, len(merged[0]))
        list_arrays = [pa.ListArray.from_arrays(offsets, values) for values in merged]
        yield pa.record_batch(
            [pa.array(pages), *list_arrays], ["page", "blocks", "once", "twice"]
        )


def _merge_page(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    once, twice = np.zeros((2, BLOCKS_PER_PAGE), np.int64)
    for batch in batches:
        arrays = (
            batch[name].flatten().to_numpy() for name in ("blocks", "once", "twice")
        )
        blocks, batch_once, batch_twice = _merge_blocks(*arrays)
        blocks %= BLOCKS_PER_PAGE
        twice[blocks] |= batch_twice | (once[blocks] & batch_once)
        once[blocks] |= batch_once
    yield pa.record_batch({"page": [key[0].as_py()], "once": [once], "twice": [twice]})


def _merge_blocks(
    blocks: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge entries with the same block index using a segmented scan with a doubling stride."""
    order = np.argsort(blocks)
    blocks = blocks[order]
    once = once[order]
    twice = twice[order]
    stride = 1
    while (indices := np.flatnonzero(blocks[:-stride] == blocks[stride:])).size:
        twice[indices] |= twice[indices + stride] | (
            once[indices] & once[indices + stride]
        )
        once[indices] |= once[indices + stride]
        stride *= 2
    is_first = np.diff(blocks, prepend=-1) != 0
    return blocks[is_first], once[is_first], twice[is_first]
