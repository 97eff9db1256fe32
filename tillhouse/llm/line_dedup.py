"""Deduplicate lines across documents.

Two Bloom filters track the line hashes seen once and seen twice. A line absent from the second
filter is unique, so its text is never shuffled for counting. The remaining candidates are counted
by exact text, which eliminates the filter's false positives.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm import bloom
from tillhouse.llm.frames import (
    join_lookup,
    document_key,
    let,
    lower_ascii,
    null_to_empty,
    unique_column_name,
    unpack_struct,
)
from tillhouse.runtime.scratch import materialize

_WHITE_SPACE = " \t\n\v\f\r"
# Use sort-merge joins for tables that grow with the corpus and are far larger in memory than on disk.
_SORT_MERGE_HINT = "merge"


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_docs: int = 5,
    keep: Literal["first", "last"] = "first",
    bits_per_line: float = bloom.BITS_PER_KEY,
    max_broadcast_bytes: int = bloom.MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` (original count) and ``n_dropped``.

    Text is split on line feeds, and lines are compared after trimming and ASCII lowercasing. A
    normalised line of at least ``min_chars`` characters that appears in at least ``min_docs``
    documents is kept only in the document with the lowest ``doc_id`` (highest if ``keep="last"``),
    which retains all of its occurrences. ``bits_per_line`` and ``max_broadcast_bytes`` affect
    performance only, never the result.

    Null or empty text counts as one empty line and is unchanged; text with all lines removed
    becomes empty. Rows with the same id count as one document, and each row is rewritten. The same
    applies to null ids, which sort first. Empty input produces empty output.
    """
    if min_docs < 2 or keep not in ("first", "last"):
        raise ValueError("min_docs must be at least 2, and keep 'first' or 'last'")
    doc_lines = docs.select(
        document_key().alias("document"), _split_lines().alias("lines")
    )
    candidates = materialize(
        _suspects(doc_lines, min_chars, bits_per_line, max_broadcast_bytes)
    )

    # Wrap the id in a struct so that null is counted and compared like any other value.
    doc_id_struct = struct(col("document.doc_id"))
    agg_fn = F.min if keep == "first" else F.max
    canonical_docs = materialize(
        candidates.select("key", "document.doc_id")
        .distinct()
        .groupBy("key")
        .agg(agg_fn(struct("doc_id")).alias("keeper"), count("*").alias("n_docs"))
        .filter(col("n_docs") >= min_docs)
        .drop("n_docs")
    ).hint(_SORT_MERGE_HINT)
    lines_to_drop = materialize(
        join_lookup(
            candidates,
            col("key"),
            canonical_docs,
            "keeper",
            struct("document", "line_no"),
        )
        .filter(doc_id_struct != col("keeper"))
        .groupBy("document")
        .agg(collect_set("line_no").alias("line_nos"))
    ).hint(_SORT_MERGE_HINT)

    tmp_col = unique_column_name(docs, "doomed")
    line_nos = coalesce(col(tmp_col), array())
    deduped = let(_split_lines(), lambda lines: _without(lines, line_nos))
    return unpack_struct(
        join_lookup(docs, document_key(), lines_to_drop, tmp_col), deduped
    ).drop(tmp_col)


def _suspects(
    doc_lines: DataFrame, min_chars: int, bits_per_line: float, max_broadcast_bytes: int
) -> DataFrame:
    """Return ``document``, ``line_no`` and ``key`` for candidate duplicates meeting ``min_chars``."""
    exploded = doc_lines.select(
        "document", posexplode("lines").alias("line_no", "line")
    )
    hashed_lines = _build_line_keys(exploded, min_chars).withColumn(
        "hash", xxhash64("key")
    )
    hashes = materialize(hashed_lines.drop("key"))
    _, seen_twice = bloom.build_filters(hashes, bits_per_line)

    line_id = struct("document", "line_no")
    if seen_twice.n_bytes <= max_broadcast_bytes:
        return seen_twice.passing(hashed_lines, line_id, max_broadcast_bytes).drop(
            "hash"
        )

    # The filter is too large to broadcast: probe it with hashes only, then join back for the text.
    matched_hashes = seen_twice.passing(hashes, line_id, max_broadcast_bytes)
    positions = matched_hashes.groupBy("document").agg(
        collect_set("line_no").alias("line_nos")
    )
    candidates = (
        doc_lines.join(positions, "document")
        .withColumn("line_no", explode("line_nos"))
        .withColumn("line", get("lines", "line_no"))
    )
    return _build_line_keys(candidates, min_chars)


def _split_lines() -> Column:
    return split(null_to_empty("text"), "\n")


def _build_line_keys(lines: DataFrame, min_chars: int) -> DataFrame:
    stripped = btrim("line", lit(_WHITE_SPACE))
    long_lines = lines.filter(length(stripped) >= min_chars)
    return long_lines.select("document", "line_no", lower_ascii(stripped).alias("key"))


def _without(lines: Column, line_nos: Column) -> Column:
    retained_line_nos = array_except(sequence(lit(0), size(lines) - 1), line_nos)
    deduped_text = array_join(
        transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
    )
    return struct(
        when(size(line_nos) > 0, deduped_text).otherwise(col("text")).alias("text"),
        size(lines).cast("long").alias("n_lines"),
        size(line_nos).cast("long").alias("n_dropped"),
    )
