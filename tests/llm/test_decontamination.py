"""Test the containment search against a brute-force comparison of all items and documents."""

import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect,
    documents,
    get_executed_plan,
    generate_text,
)
from tillhouse.llm.decontamination import drop_contaminated, find_leaks

BENCHMARK_ITEMS = [
    *(
        (n, generate_text(n, size))
        for n, size in enumerate([5, 6, 9, 14, 20, 21, 37, 54, 70, 300, 1500])
    ),
    *[
        (20, None),
        (21, ""),
        (22, "Just three words"),
        (None, generate_text(23, 30)),
        (3, generate_text(3, 14)),
    ],
    (24, "Die Straße ist heute wirklich sehr naß"),
]


def make_contaminated_docs() -> list[tuple]:
    texts = [*EDGE_CASE_TEXTS, "just THREE words!", "just three words and then more"]
    for n, (_, item) in enumerate(BENCHMARK_ITEMS):
        words = (item or "").split()
        mid = len(words) // 2
        variants = [
            " ".join(words),
            "”, \n“".join(words).upper(),
            " ".join(words[:-2]),
            " ".join(words[:-3]),
            " ".join([*words[:mid], "changed", *words[mid + 1 :]]),
            " ".join([*words[:mid], generate_text(n + 50, 400), *words[mid:]]),
        ]
        texts += [
            f"{generate_text(n + 100, 7 * k + n)} {text} {generate_text(n + 200, k)}"
            for k, text in enumerate(variants)
        ]
    texts.append(f"{generate_text(300, 200_000)} {BENCHMARK_ITEMS[3][1]}")
    return [
        *enumerate(texts),
        (None, BENCHMARK_ITEMS[4][1]),
        (None, BENCHMARK_ITEMS[4][1]),
        (None, BENCHMARK_ITEMS[5][1]),
    ]


def reference_shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").casefold())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def reference_leaks(text: str | None, items: list[tuple]) -> dict:
    doc_shingles = reference_shingles(text)
    item_shingles = ((item_id, reference_shingles(item)) for item_id, item in items)
    containment = {
        item_id: len(shingles & doc_shingles) / len(shingles)
        for item_id, shingles in item_shingles
        if shingles
    }
    return {item_id: score for item_id, score in containment.items() if score >= 0.8}


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string").coalesce(
        1
    )


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 15_000])
def test_find_leaks_matches_brute_force(spark, items, max_index_bytes):
    docs = make_contaminated_docs()
    rows = collect(
        find_leaks(documents(spark, docs), items, max_index_bytes=max_index_bytes)
    )
    assert len(rows) == len(docs)
    for row in rows:
        actual = {leak["item_id"]: leak["containment"] for leak in row["leaks"]}
        assert actual == reference_leaks(row["text"], BENCHMARK_ITEMS) and len(
            actual
        ) == len(row["leaks"])
    assert any(leak["containment"] == 0.8 for row in rows for leak in row["leaks"])


def test_keeps_clean_documents_without_shuffle(spark, items):
    docs = documents(
        spark, [(1, BENCHMARK_ITEMS[6][1]), (2, generate_text(99, 50)), (3, None)]
    )
    clean_df = drop_contaminated(docs.selectExpr("*", "7 AS leaks"), items)
    assert "Exchange" not in get_executed_plan(clean_df)
    assert [(row["doc_id"], row["leaks"]) for row in collect(clean_df)] == [
        (2, 7),
        (3, 7),
    ]
    assert drop_contaminated(docs, items.limit(0)).count() == 3
