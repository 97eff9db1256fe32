"""Test the table operators against brute-force results, with and without skew handling."""

import random
from collections import Counter, defaultdict
from itertools import zip_longest

import pytest

from tests.shop import collect_multiset, create_df, collect_dict
from tillhouse.operators import joins, rules
from tillhouse.operators.diff import diff
from tillhouse.operators.key_checks import KeyCheck, count_key_violations
from tillhouse.operators.numbering import add_global_row_number, add_running_totals
from tillhouse.operators.skew import HOT_KEY_ROWS_SETTING, find_hot_keys
from tillhouse.session import overridden

SCHEMA = "place bigint, a string, b int, weight int"


def generate_skewed_rows(seed: int, count: int = 400) -> list[tuple]:
    rng = random.Random(seed)
    skewed_keys = ["hot"] * 20 + [None] * 15 + [f"k{n}" for n in range(25)]
    positions = rng.sample(range(-(10**15), 10**15), count)
    return [
        (p, rng.choice(skewed_keys), rng.choice([1, 2, None]), rng.randrange(3))
        for p in positions
    ]


def group_by_key(rows: list[tuple]) -> dict[tuple, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[1:3]].append(row)
    return groups


@pytest.fixture(params=["5", "1000000"], ids=["hot keys split", "no hot keys"])
def many_tasks(request, spark):
    settings = {
        HOT_KEY_ROWS_SETTING: request.param,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, settings):
        yield


def test_running_totals(spark, many_tasks):
    rows = generate_skewed_rows(1)
    expected = Counter(
        (*row, index + 1, sum(r[3] for r in group[: index + 1]))
        for group in group_by_key(rows).values()
        for index, row in enumerate(group)
    )
    totals = {"turn": "1", "so_far": "weight"}
    result_df = add_running_totals(
        create_df(spark, rows, SCHEMA), ["a", "b"], ["place"], totals
    )
    assert collect_multiset(result_df) == expected


@pytest.mark.parametrize("count", [0, 3, 400])
def test_global_row_number(spark, many_tasks, count):
    rows = generate_skewed_rows(2, count)
    numbered_df = add_global_row_number(
        create_df(spark, rows, SCHEMA), ["weight", "place"], "n", after=2**40
    )
    sorted_rows = sorted(rows, key=lambda row: (row[3], row[0]))
    assert collect_multiset(numbered_df) == Counter(
        (*row, n) for n, row in enumerate(sorted_rows, 2**40 + 1)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_builtin_join(spark, many_tasks, how):
    df = create_df(spark, generate_skewed_rows(3), SCHEMA)
    lookup_df = create_df(
        spark, [("hot", 1), ("k1", 2), ("unused", 3), (None, 4)], "a string, found int"
    )
    joined_df = joins.lookup_join(
        df, lookup_df, ["a"], find_hot_keys(df, ["a"]), ["place"], how
    )
    assert collect_multiset(joined_df) == collect_multiset(df.join(lookup_df, "a", how))


def test_diff_pairs_duplicate_and_null_keys_in_order(spark, many_tasks):
    before = generate_skewed_rows(4)
    after = generate_skewed_rows(5)
    before_groups = group_by_key(before)
    after_groups = group_by_key(after)
    expected = Counter()
    for key in {*before_groups, *after_groups}:
        for b, a in zip_longest(before_groups[key], after_groups[key]):
            matched_op = b and a and ("none" if b[3] == a[3] else "update")
            expected[
                matched_op or ("insert" if a else "delete"), b and b[0], a and a[0]
            ] += 1
    input_dfs = (create_df(spark, rows, SCHEMA) for rows in (before, after))
    diff_df = diff(*input_dfs, ["a", "b"], ["weight"], order="place")
    assert (
        collect_multiset(diff_df, "operation", "before.place", "after.place")
        == expected
    )


def test_diff_on_unique_keys_distinguishes_null_values_from_missing_rows(spark):
    before_df = create_df(
        spark, [(1, None), (2, None), (3, "x"), (4, None)], "id int, v string"
    )
    after_df = create_df(
        spark, [(1, None), (2, "x"), (3, None), (5, None)], "id int, v string"
    )
    operations = collect_dict(
        diff(before_df, after_df, ["id"], ["v"]), "id", "operation"
    )
    assert operations == {1: "none", 2: "update", 3: "update", 4: "delete", 5: "insert"}


def test_sampling_detects_only_hot_keys(spark):
    df = spark.range(600_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id) END AS lead",
        "id",
    )
    hot_keys = find_hot_keys(df, ["lead", "id"])
    assert "id" not in hot_keys
    assert set(
        collect_multiset(df.filter(hot_keys.test("lead")).select("lead").distinct())
    ) == {("hot",), (None,)}


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_batch_splits_table_without_losing_matches(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", broadcast_limit)
    df = create_df(spark, generate_skewed_rows(6), SCHEMA)
    keys = [("hot", 1), (None, None), ("k3", None), ("hot", 1)]
    batch = joins.Batch.hold(create_df(spark, keys, "a string, b int"))
    candidates_df = batch.near(df, ["a", "b"])
    unmatched_df = batch.far(df, ["a", "b"])
    assert batch.count == 4
    assert collect_multiset(candidates_df) + collect_multiset(
        unmatched_df
    ) == collect_multiset(df)
    assert not set(collect_multiset(unmatched_df, "a", "b")) & set(keys)
    assert unmatched_df.isEmpty() == (broadcast_limit == 0)


def test_key_checks_count_violating_rows(spark):
    tables = {
        "child": create_df(
            spark, [(1, "a", 7), (2, "a", 7), (3, "b", 8)], "id int, t string, up int"
        ),
        "parent": create_df(spark, [(8, "a"), (9, "b")], "id bigint, t string"),
    }
    unique_check = KeyCheck("child", ("t", "up"))
    fk_check = KeyCheck("child", ("up",), "parent", ("id",))
    passing_checks = [
        KeyCheck("child", ("id",)),
        KeyCheck("child", ("t",), "parent", ("t",)),
    ]
    assert count_key_violations(
        [*passing_checks, unique_check, fk_check], tables.get
    ) == {unique_check: 2, fk_check: 2}


def test_nulls_pass_single_column_checks_but_compare_equal_in_composite_keys(spark):
    df = create_df(
        spark, [("x", None), (None, "x"), *[(None, None)] * 2], "a string, b string"
    )
    composite_check = KeyCheck("t", ("a", "b"))
    checks = [
        KeyCheck("t", ("a",)),
        KeyCheck("t", ("a",), "t", ("b",)),
        composite_check,
    ]
    assert count_key_violations(checks, lambda _: df) == {composite_check: 2}


def test_rules_handle_nulls_as_declared(spark):
    df = create_df(spark, enumerate([None, None, -1, 5, 5, 7]), "place bigint, v int")
    parents = {"known": create_df(spark, [(5,), (5,), (None,)], "id int")}
    expected = {
        rules.not_null("v"): (0, 2, [0, 1]),
        rules.non_negative("v"): (2, 1, [2]),
        rules.between("v", -1, 7): (2, 0, []),
        rules.satisfies("v is positive", ["v"], "v > 0"): (0, 3, [0, 1]),
        rules.unique("v"): (2, 2, [3]),
        rules.unique_together("v alone is unique", ["v"]): (0, 4, [0, 3]),
        rules.primary_key("v"): (0, 4, [0, 3]),
        rules.foreign_key("v", "known", "id"): (2, 2, [2, 5]),
    }
    results = {
        r.rule: r for r in rules.evaluate(df, list(expected), parents=parents).collect()
    }
    samples = sorted(
        rules.get_failure_samples(df, list(expected), "place", 2, parents).collect()
    )
    for rule, (missing, unexpected, sample_positions) in expected.items():
        result = results[rule.name]
        assert (result.missing_count, result.unexpected_count) == (
            missing,
            unexpected,
        ), rule.name
        assert result.unexpected_percent == pytest.approx(
            100 * unexpected / (6 - missing)
        )
        assert [
            sample.position for sample in samples if sample.rule == rule.name
        ] == sample_positions
