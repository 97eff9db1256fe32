"""Near-duplicate detection using SimHash fingerprints and block-based bucketing.

By the pigeonhole principle, two fingerprints within Hamming distance k match on at least one of any
k + 1 disjoint bit blocks. Each distinct fingerprint is therefore assigned to one bucket per block
and compared only within those buckets. Oversized buckets are split recursively in the same way,
using the bits on which their members still differ (Manku et al., "Detecting Near-Duplicates for Web
Crawling", 2007). This bounds bucket size for both very large corpora and very large near-duplicate
groups without missing any matches.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    getbit,
    lit,
    min_by,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillhouse.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
    union_pairs,
)
from tillhouse.llm.frames import join_lookup, document_key, unique_column_name
from tillhouse.llm.tasks import chunks, per_text, ship_library
from tillhouse.llm.words import shingles
from tillhouse.operators.joins import Batch
from tillhouse.runtime.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_BUCKET_SIZE = 2048
_SEED = 42
_FINGERPRINTS_PER_CHUNK = 1 << 16


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and its group's ``component_id``.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A fingerprint bit is set if it
    is set in more than half of the XXH64 hashes of the text's shingles, including duplicates; ties
    resolve to 0. A text with fewer than ``shingle_words`` words forms a single shingle. Null and
    blank texts have fingerprint 0 and are matched like any other text.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the minimum ID in the connected component. Rows with null IDs are also
    matched; a group with only null IDs has a null ``component_id``. Duplicate rows are preserved,
    and empty input produces empty output.
    """
    groups, representatives = _build_groups(docs, shingle_words, max_distance)
    component_ids = representatives.select("group", "leader.doc_id")
    labelled = join_lookup(
        groups, col("group"), component_ids, "component_id", col("document")
    )
    return labelled.select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum ID in each group from :func:`find_near_duplicate_groups`.

    If that row has exact duplicates, only one copy is kept. A row with a null ID is kept only if
    every ID in its group is null.
    """
    _, representatives = _build_groups(docs, shingle_words, max_distance)
    key_col = unique_column_name(docs, "document")
    row_number_col = unique_column_name(docs, "copy")
    # A plain string key lets the window and the inner join share a single shuffle of the texts.
    representative_keys = representatives.select(
        col("leader").cast("string").alias(key_col)
    )
    return (
        docs.withColumn(key_col, document_key().cast("string"))
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(col(row_number_col) == 1)
        .join(representative_keys, key_col)
        .drop(key_col, row_number_col)
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``node``, ``root``) connecting ``fingerprint`` values within ``max_distance``.

    Each task emits a spanning forest of the matching pairs it finds rather than every pair.
    """
    if max_distance < 0 or max_bucket < 2**max_distance:
        raise ValueError(
            "max_distance must be 0 or more, and max_bucket 2 ** max_distance or more"
        )
    ship_library(fingerprints.sparkSession)
    n_blocks = max_distance + 1
    in_block = np.arange(64) % n_blocks == np.arange(n_blocks)[:, None]
    initial_masks = lit(np.packbits(in_block).view(np.int64).tolist()).cast(
        "array<long>"
    )
    pending = materialize(fingerprints.select("fingerprint").distinct()).withColumns(
        {"bucket": lit(0).cast("long"), "blocks": initial_masks}
    )
    buckets = []
    while True:
        block_value = col("fingerprint").bitwiseAND(col("block"))
        members = pending.withColumn("block", explode("blocks")).select(
            xxhash64("bucket", "block", block_value).alias("bucket"), "fingerprint"
        )
        differing_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        oversized = Batch.hold(
            members.groupBy("bucket")
            .agg(F.count("*").alias("size"), differing_bits.alias("differing"))
            .filter(col("size") > max_bucket)
            .select(
                "bucket", _build_block_masks(col("differing"), n_blocks).alias("blocks")
            )
        )
        if not oversized.count:
            buckets.append(members)
            break
        members_with_masks = materialize(
            join_lookup(
                members, col("bucket"), oversized.rows, "blocks", col("fingerprint")
            )
        )
        buckets.append(members_with_masks.filter("blocks IS NULL").drop("blocks"))
        pending = members_with_masks.filter("blocks IS NOT NULL")

    return (
        reduce(DataFrame.unionByName, buckets)
        .groupBy("bucket")
        .agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
        .mapInArrow(partial(_verify_candidate_pairs, max_distance), EDGE_SCHEMA)
    )


def _build_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``group`` of each ``document`` and each group's representative (``leader``)."""
    fingerprint_func = partial(_compute_fingerprints, shingle_words)
    fingerprint = per_text(docs.sparkSession, fingerprint_func, "long").alias(
        "fingerprint"
    )
    fingerprints = materialize(
        docs.select(document_key().alias("document"), fingerprint)
    )
    components = connected_components(link_fingerprints(fingerprints, max_distance))
    labelled = join_lookup(
        fingerprints, col("fingerprint"), components, "group", col("document")
    )
    groups = materialize(labelled.withColumn("group", coalesce("group", "fingerprint")))
    sort_key = struct(col("document.doc_id").isNull(), "document")
    representatives = groups.groupBy("group").agg(
        min_by("document", sort_key).alias("leader")
    )
    return groups, materialize(representatives)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for index, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        shingle_bytes = map(b" ".join, shingles(text.lower().split(), shingle_words))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingle_bytes, repeat(_SEED)), np.uint64
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        fingerprint_bits[index] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))


def _build_block_masks(bits: Column, n_blocks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``n_blocks`` bitmasks."""
    positions = F.filter(sequence(lit(0), lit(63)), lambda pos: getbit(bits, pos) == 1)
    zero = lit(0).cast("long")
    one = lit(1).cast("long")

    def build_mask(block: Column) -> Column:
        block_positions = F.filter(
            positions, lambda _, index: index % n_blocks == block
        )
        return aggregate(
            block_positions,
            zero,
            lambda acc, pos: acc.bitwiseOR(call_function("shiftleft", one, pos)),
        )

    return transform(sequence(lit(0), lit(n_blocks - 1)), build_mask)


def _verify_candidate_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = batch["members"]
        for chunk in chunks(buckets.value_lengths(), _FINGERPRINTS_PER_CHUNK):
            yield _find_bucket_edges(buckets[chunk], max_distance)


def _find_bucket_edges(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Compare all pairs in each bucket by increasing offset and return edges connecting matches."""
    fingerprints = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    parents = np.arange(len(fingerprints))
    left = np.arange(len(fingerprints))
    for offset in count(1):
        left = left[left + offset < bucket_end[left]]
        if not left.size:
            break
        distance = np.bitwise_count(
            (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        )
        matches = left[distance <= max_distance]
        union_pairs(parents, matches, matches + offset)
    is_non_root = fingerprints[parents] != fingerprints
    return build_star_edges(
        fingerprints[is_non_root], fingerprints[parents[is_non_root]]
    )
