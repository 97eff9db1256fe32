"""Benchmark decontamination using size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it. Items are
therefore partitioned by size, and each partition is queried with overlapping windows of a matching
size. Within a window, containment implies a known Jaccard similarity, which determines how many
MinHash values the partition needs (based on Zhu et al., "LSH Ensemble", 2016). That similarity is
only about 0.2, so each LSH band holds a single value. Candidates are verified against the whole
document by comparing exact word shingles.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_set,
    concat,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.frames import (
    join_lookup,
    document_key,
    null_to_empty,
    unique_column_name,
)
from tillhouse.llm.tasks import per_text
from tillhouse.llm.words import normalize_text, shingle_hashes, shingles
from tillhouse.operators.joins import Batch
from tillhouse.runtime.scratch import materialize

MAX_INDEX_BYTES = 64 << 20
_INDEX_BYTES_PER_ITEM = 1500
_MIN_PARTITION = 4
_MAX_INITIAL_STRIDE = 16


@dataclass(frozen=True)
class LeakSearchConfig:
    """Matching and recall settings for leak detection.

    An item has leaked if a document contains at least ``threshold`` of its distinct shingles. When
    they occur in one passage, the false negative probability is at most ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"{self} is out of range")

    def hashes_needed(self, item_size: int, window_size: int) -> int:
        """Return how many MinHash values are needed to detect an item contained in a window."""
        overlap = self.threshold * item_size
        jaccard = overlap / (window_size + item_size - overlap)
        return math.ceil(math.log(self.miss_rate) / math.log(1 - jaccard))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add ``leaks``: the ``item_id`` and exact ``containment`` of each item in ``text``, sorted.

    ``benchmark`` has ``item_id`` and ``text`` columns. Matching ignores case, punctuation and
    whitespace. An item shorter than one shingle only matches a document with exactly those words.
    Null and empty texts on either side never match; ids may be null. Items are deduplicated,
    duplicate documents are each searched, and either input may be empty.

    The index is broadcast so documents are searched without a shuffle. If it would exceed roughly
    ``max_index_bytes``, the benchmark is split into blocks and ``docs`` is scanned once per block.
    """
    spark = docs.sparkSession
    items = Batch.hold(
        benchmark.select(
            "item_id", make_valid_utf8(null_to_empty("text")).alias("text")
        ).distinct(),
        n_bytes=f"coalesce(sum(octet_length(text) + {_INDEX_BYTES_PER_ITEM}), 1)",
    )
    n_blocks = math.ceil(items.tallies["n_bytes"] / max_index_bytes)
    id_type = items.rows.schema["item_id"].dataType.simpleString()

    def search_block(block: int) -> Column:
        block_df = items.rows.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        )
        index = spark.sparkContext.broadcast(
            ContainmentIndex(block_df.toArrow(), config)
        )
        return_type = f"array<struct<item_id: {id_type}, containment: double>>"
        return per_text(spark, lambda texts: index.value.leaks(texts), return_type)

    def materialize_leaks(block: int) -> DataFrame:
        matches = docs.select(
            document_key().alias("document"), search_block(block).alias("leaks")
        )
        return materialize(matches.select("document", explode("leaks").alias("leak")))

    annotated = docs.withColumn("leaks", search_block(0))
    if n_blocks > 1:
        extra_leaks = reduce(
            DataFrame.union, map(materialize_leaks, range(1, n_blocks))
        )
        leaks_by_doc = materialize(
            extra_leaks.groupBy("document").agg(collect_set("leak").alias("all"))
        )
        extra_col = unique_column_name(annotated, "more")
        all_leaks = concat("leaks", coalesce(extra_col, array()))
        annotated = join_lookup(annotated, document_key(), leaks_by_doc, extra_col)
        annotated = annotated.withColumn("leaks", all_leaks).drop(extra_col)
    return annotated.withColumn("leaks", sort_array(array_distinct("leaks")))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop documents in which :func:`find_leaks` finds an item, leaving other rows unchanged."""
    packed = docs.select("doc_id", "text", struct("*").alias("row"))
    return (
        find_leaks(packed, benchmark, config)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


class _IndexPartition:
    """An LSH index over the MinHash signatures of similarly sized items."""

    def __init__(self, items: list[int], signatures: np.ndarray) -> None:
        self.n_hashes = signatures.shape[1]
        keys = self._keys(signatures, np.arange(self.n_hashes)).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.items = np.repeat(np.array(items, np.int32), self.n_hashes)[order]
        # Most window hashes match no item, so prefilter them with a bitmap of their low bits.
        self.occupied = np.zeros(1 << max(len(keys).bit_length() + 3, 18), bool)
        self.occupied[signatures & np.uint32(len(self.occupied) - 1)] = True

    def candidates(
        self, windows: np.ndarray, docs: np.ndarray
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield ``(doc, items)`` where the items share a MinHash value with a window of ``doc``."""
        values = windows[:, : self.n_hashes]
        window, band = np.nonzero(
            self.occupied[values & np.uint32(len(self.occupied) - 1)]
        )
        keys = self._keys(values[window, band], band)
        starts, stops = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        hits = np.column_stack([docs[window], starts, stops])[starts < stops]
        for doc, start, stop in set(map(tuple, hits.tolist())):
            yield doc, self.items[start:stop].tolist()

    @staticmethod
    def _keys(values: np.ndarray, bands: np.ndarray) -> np.ndarray:
        return bands.astype(np.int64) << 32 | values


class ContainmentIndex:
    """An index of one block of benchmark items, partitioned by shingle count in powers of two."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig) -> None:
        self.search = config
        self.item_ids = items["item_id"].combine_chunks()
        self.texts = [normalize_text(text) for text in items["text"].to_pylist()]
        hashes = [
            np.unique(shingle_hashes(t.split(), config.shingle_words))
            for t in self.texts
        ]

        by_size = defaultdict(list)
        for item, item_hashes in enumerate(hashes):
            if len(item_hashes):
                by_size[
                    max(1 << (len(item_hashes) - 1).bit_length(), _MIN_PARTITION)
                ].append(item)
        n_hashes = {
            size: config.hashes_needed(
                min(len(hashes[item]) for item in members), 2 * size
            )
            for size, members in by_size.items()
        }
        # Multiplying by an odd number permutes the 32-bit hashes.
        seeds = np.random.default_rng(0).integers(
            2**32, size=max(n_hashes.values(), default=0)
        )
        self.multipliers = (seeds | 1).astype(np.uint32)

        def minhash(item: int, size: int) -> np.ndarray:
            return np.outer(self.multipliers[: n_hashes[size]], hashes[item]).min(
                axis=1
            )

        self.partitions = {
            size: _IndexPartition(
                members, np.array([minhash(item, size) for item in members])
            )
            for size, members in by_size.items()
        }

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the verified matching items and their containment scores for each text."""
        shingle_size = self.search.shingle_words
        doc_words = [normalize_text(text).split() for text in texts.to_pylist()]
        candidates = self._candidates(
            [shingle_hashes(words, shingle_size) for words in doc_words]
        )
        items, scores, offsets = [], [], [0]
        for doc, words in enumerate(doc_words):
            doc_set = set(shingles(words, shingle_size)) if doc in candidates else set()
            for item in candidates.get(doc, ()):
                item_set = set(shingles(self.texts[item].split(), shingle_size))
                if (
                    score := len(item_set & doc_set) / len(item_set)
                ) >= self.search.threshold:
                    items.append(item)
                    scores.append(score)
            offsets.append(len(items))
        fields = [
            self.item_ids.take(pa.array(items, pa.int32())),
            pa.array(scores, pa.float64()),
        ]
        matches = pa.StructArray.from_arrays(fields, ["item_id", "containment"])
        return pa.ListArray.from_arrays(offsets, matches)

    def _candidates(self, hashes: list[np.ndarray]) -> dict[int, set[int]]:
        """Find the candidate items for each document using sliding windows.

        Each window spans two strides, so any passage of one stride fits entirely in some window.
        """
        candidates = defaultdict(set)
        if not self.partitions or not hashes:
            return candidates
        stride = min(*self.partitions, _MAX_INITIAL_STRIDE)
        signatures, docs, positions = self._stride_signatures(hashes, stride)
        while stride <= max(self.partitions):
            next_indices = np.arange(len(docs)) + (np.diff(docs, append=-1) == 0)
            windows = np.minimum(signatures, signatures[next_indices])
            if stride in self.partitions:
                for doc, items in self.partitions[stride].candidates(windows, docs):
                    candidates[doc].update(items)
            # Reuse every second window as a stride at the next size.
            is_even = positions % 2 == 0
            signatures = windows[is_even]
            docs = docs[is_even]
            positions = positions[is_even] // 2
            stride *= 2
        return candidates

    def _stride_signatures(
        self, hashes: list[np.ndarray], stride: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the signature, document and position in it of each run of ``stride`` shingles."""
        sizes = np.array([len(doc_hashes) for doc_hashes in hashes])
        n_strides = -(-sizes // stride)
        docs = np.repeat(np.arange(len(hashes)), n_strides)
        positions = np.arange(len(docs)) - (np.cumsum(n_strides) - n_strides)[docs]
        ends = np.cumsum(sizes)[docs]
        starts = ends - sizes[docs] + positions * stride
        # Pad each document's last run with its last shingle, which does not affect the minimum.
        runs = np.concatenate(hashes)[
            np.minimum(starts + np.arange(stride)[:, None], ends - 1)
        ]
        minhashes = [(runs * multiplier).min(axis=0) for multiplier in self.multipliers]
        return np.column_stack(minhashes), docs, positions
