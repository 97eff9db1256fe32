"""Test line deduplication against a pure-Python reference, and test its Bloom filters."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, xxhash64

from tests.llm.corpus import (
    LARGE_SCALE_CONF,
    EDGE_CASE_TEXTS,
    collect,
    documents,
    generate_text,
)
from tillhouse.llm.bloom import build_filters
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.session import overridden

HOT, OF_FIVE, OF_FOUR = (generate_text(seed, 14) for seed in (1, 2, 3))
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *(
        (
            n,
            f"{generate_text(n, 20)}\n \t{HOT.encode().upper().decode() if n % 2 else HOT}\r\n",
        )
        for n in range(10, 70)
    ),
    *((n, f"{OF_FIVE}\n\n{OF_FIVE}") for n in range(70, 75)),
    *((n, f"{OF_FOUR}\n{OF_FOUR}") for n in (80, 81, 82, 83, 83, 83)),
    *((n, f"{'é' * 39}\n{'é' * 40}\n{'ÉÜ'[n % 2] * 40}") for n in range(90, 96)),
    (None, f"{OF_FIVE}\nend"),
    (12, f"the same id with another text\n\n{HOT}"),
    (40, "\n".join([HOT, "short"] * 5000)),
]


def reference_line_dedup(rows: list[tuple], select_doc_id) -> Counter:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(-1 if doc_id is None else doc_id)
    canonical_ids = {
        k: select_doc_id(ids)
        for k, ids in doc_ids_by_line.items()
        if len(k) >= 40 and len(ids) >= 5
    }
    results = Counter()
    for doc_id, text in rows:
        doc_key, lines = -1 if doc_id is None else doc_id, (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_key) == doc_key
        ]
        results[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


@pytest.mark.parametrize(
    ("options", "settings"),
    [
        ({"keep": "first"}, {}),
        (
            {"keep": "last", "max_broadcast_bytes": 0, "bits_per_line": 1},
            LARGE_SCALE_CONF,
        ),
    ],
)
def test_line_dedup_matches_reference(spark, options, settings):
    with overridden(spark, settings):
        rows = collect(remove_repeated_lines(documents(spark, ROWS), **options))
    expected = reference_line_dedup(ROWS, min if options["keep"] == "first" else max)
    assert Counter(tuple(row.values()) for row in rows) == expected


def test_bloom_filter_finds_all_duplicates_with_few_false_positives(spark):
    # Values below 2,000 are duplicated in another partition.
    values_df = spark.range(0, 42_000, 1, 4).select((col("id") % 40_000).alias("value"))
    hashed_df = values_df.withColumn("hash", xxhash64("value"))
    seen_filter, duplicate_filter = build_filters(hashed_df)
    assert duplicate_filter.n_pages > 1
    assert (
        seen_filter.passing(hashed_df, col("value"), seen_filter.n_bytes).count()
        == 42_000
    )
    candidates = {
        row.value
        for row in duplicate_filter.passing(
            hashed_df, col("value"), duplicate_filter.n_bytes
        ).collect()
    }
    assert candidates >= set(range(2000)) and len(candidates) < 2400
