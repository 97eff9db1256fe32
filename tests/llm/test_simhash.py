"""Tests for SimHash deduplication against a brute-force pairwise reference."""

import random
from collections import Counter

from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    LARGE_SCALE_CONF,
    EDGE_CASE_TEXTS,
    collect,
    documents,
    get_executed_plan,
    generate_text,
)
from tillhouse.llm.components import EDGE_SCHEMA, connected_components
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tillhouse.session import overridden

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((n, generate_text(n, 60)) for n in range(10, 30)),
    *((n, f"{generate_text(1, 300)} {generate_text(n, n % 9)}") for n in range(30, 70)),
    *((n, generate_text(2, 40).replace(" ", "\t \n")) for n in range(70, 110)),
    *[(10, generate_text(10, 60))] * 2,
    *[
        (None, generate_text(2, 40)),
        (None, generate_text(3, 40)),
        (200, generate_text(4, 60_000)),
    ],
]


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if left not in components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def reference_components(fingerprints: set[int]) -> dict[int, frozenset]:
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= 4
    )
    return find_components(fingerprints, edges)


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = reference_components({value for _, value in fingerprints})
    docs_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (i for i, other in docs_with_id if other in components[value]),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def test_groups_match_pairwise_reference(spark):
    with overridden(spark, LARGE_SCALE_CONF):
        rows = find_near_duplicate_groups(documents(spark, ROWS)).collect()
    unsigned_rows = Counter(
        (i, value % 2**64, component_id) for i, value, component_id in rows
    )
    assert unsigned_rows == Counter(reference_groups(ROWS))
    assert len({row.fingerprint for row in rows if row.component_id == 30}) > 5


def test_deduplication_keeps_one_row_per_group(spark):
    with overridden(spark, LARGE_SCALE_CONF):
        deduplicated_df = drop_near_duplicates(documents(spark, ROWS))
        # Expect one shuffle for the documents and one for the group representatives.
        assert get_executed_plan(deduplicated_df).count("Exchange") == 2
        rows = collect(deduplicated_df)
    assert Counter(row["doc_id"] for row in rows) == Counter(
        {row[2] for row in reference_groups(ROWS)}
    )
    assert all((row["doc_id"], row["text"]) in ROWS for row in rows)


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(0)

    def flip_bits(centre: int, distance: int, bit_width: int = 64) -> int:
        return centre ^ sum(1 << bit for bit in rng.sample(range(bit_width), distance))

    centres = [rng.getrandbits(64) for _ in range(150)]
    dense_cluster = {flip_bits(centres[0], rng.randint(3, 9), 30) for _ in range(700)}
    boundary_cases = {flip_bits(centre, 4 + n % 2) for n, centre in enumerate(centres)}
    fingerprints = {
        value - 2**63 for value in {*centres, *dense_cluster, *boundary_cases}
    }
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    ).coalesce(2)
    edges = link_fingerprints(df, max_bucket=64).collect()
    assert find_components(fingerprints, edges) == reference_components(fingerprints)


def test_finds_connected_components_across_tasks(spark):
    nodes = random.Random(0).sample(range(-500, 500), 160)
    chain = list(zip(nodes[:40], nodes[1:41]))
    star = [(nodes[50], leaf) for leaf in nodes[50:]]
    edges_df = spark.createDataFrame(chain + star + star, EDGE_SCHEMA).coalesce(2)
    roots = connected_components(edges_df, links_per_task=60).collect()
    components = find_components(nodes, chain + star)
    assert sorted(roots) == sorted(
        (n, min(component))
        for n, component in components.items()
        if n != min(component)
    )
