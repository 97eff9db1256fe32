"""Accuracy tests for approximate and ML queries against exact counts and held-out labels."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests.comparison import run_sql
from tests.shop import create_df, collect_dict
from tillhouse.model import SEGMENTS
from tillhouse.plans.segments import compute_holdout_accuracy, suggest_segments
from tillhouse.queries import learning, profiles, sales, sql


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


def run_reference_query(step: str, folder: str) -> list[dict]:
    return run_sql(sql.statement(step), folder).to_pylist()


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_distinct_estimates_are_within_five_percent(spark, folder):
    value_counts = defaultdict(Counter)
    for cell in run_reference_query("raw_cells", folder):
        if cell["value"] is not None:
            value_counts[cell["table_name"], cell["column_name"]][cell["value"]] += 1
    estimates = profiles.profile_distinct_approx(spark, folder).collect()
    assert len(estimates) == len(value_counts) == 23
    for row in estimates:
        counts = value_counts[row.table_name, row.column_name]
        assert row.distinct_estimate <= row.value_count == counts.total()
        assert is_within_tolerance(row.distinct_estimate, len(counts))


def test_quantile_rank_error_is_within_tolerance(spark, folder):
    values_by_column = defaultdict(list)
    for measure in run_reference_query("fact_measures", folder):
        if measure["value"] is not None:
            values_by_column[measure["column_name"]].append(measure["value"])
    estimates = profiles.profile_quantiles_approx(spark, folder).collect()
    assert len(estimates) == 25
    for row in estimates:
        values = sorted(values_by_column[row.column_name])
        min_rank = bisect_left(values, row.value) + 1
        max_rank = bisect_right(values, row.value)
        tolerance = len(values) / 1000 + 1
        assert row.value_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= row.percentile * len(values) / 100
            <= max_rank + tolerance
        )


def test_sliding_windows_have_exact_sales_and_counts_within_tolerance(spark, folder):
    lines_by_day = defaultdict(list)
    for line in run_reference_query("current_fact", folder):
        lines_by_day[line["order_date"].toordinal()].append(line)
    windows = sales.date_range_orders_approx(spark, folder).collect()
    assert sorted(row.range_end.toordinal() for row in windows) == sorted(lines_by_day)
    for row in windows:
        end = row.range_end.toordinal()
        lines = [
            line
            for day in range(end - 29, end + 1)
            for line in lines_by_day.get(day, ())
        ]
        assert row.total_sales == sum(line["total_price"] or 0 for line in lines)
        assert is_within_tolerance(
            row.order_estimate, len({line["order_id"] for line in lines})
        )
        assert is_within_tolerance(
            row.customer_estimate, len({line["customer_id"] for line in lines})
        )


def test_segment_accuracy_meets_most_frequent_channel_baseline(spark, folder):
    channel_counts = defaultdict(Counter)
    for line in run_reference_query("current_fact", folder):
        channel_counts[line["customer_id"]][line["channel"]] += 1
    buyers = [
        c
        for c in run_reference_query("stage_customers", folder)
        if c["customer_id"] in channel_counts
    ]
    labels = {
        c["customer_id"]: c["segment"] for c in buyers if c["segment"] in SEGMENTS
    }
    imputed = {c["customer_id"]: None for c in buyers if c["segment_imputed"]}
    labels_by_channel = defaultdict(Counter)
    for customer_id, label in labels.items():
        labels_by_channel[
            max(
                sorted(channel_counts[customer_id]), key=channel_counts[customer_id].get
            )
        ][label] += 1
    baseline = sum(max(counts.values()) for counts in labels_by_channel.values()) / len(
        labels
    )

    suggestions_df = learning.suggest_missing_segments(spark, folder)

    assert (
        collect_dict(suggestions_df, "customer_id", "known_segment") == labels | imputed
    )
    assert set(
        collect_dict(suggestions_df, "customer_id", "suggested_segment").values()
    ) <= set(SEGMENTS)
    assert compute_holdout_accuracy(suggestions_df) >= baseline - 0.01


@pytest.mark.parametrize(
    ("segments", "suggested"),
    [
        (["Retail", "Corporate"], ["Corporate", "Retail"]),
        (["Retail", "Unknown"], [None, "Retail"]),
        (["Unknown", "Unknown"], [None, None]),
    ],
)
def test_segment_suggestions_have_no_label_leakage(spark, segments, suggested):
    lines_df = create_df(
        spark,
        [(0, "retail", Decimal(1)), (1, "export", Decimal(-50))],
        "customer_id int, channel string, quantity decimal(12,2)",
    )
    customers_df = create_df(
        spark,
        [(n, segment, segment == "Unknown") for n, segment in enumerate(segments)],
        "customer_id int, segment string, segment_imputed boolean",
    )
    suggestions = collect_dict(
        suggest_segments(lines_df, customers_df), "customer_id", "suggested_segment"
    )
    assert suggestions == dict(enumerate(suggested))
