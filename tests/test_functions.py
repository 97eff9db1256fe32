"""Tests for scalar expressions against plain Python. All malformed inputs are synthetic."""

import csv
import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.shop import create_df
from tillhouse.functions import dates, formats, money, parsing, text
from tillhouse.session import overridden

batch_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def text_batch_strategy(tokens: list[str]):
    texts = st.lists(st.sampled_from(tokens), max_size=7).map("".join)
    return st.lists(texts, min_size=100, max_size=150)


def apply(spark, function, values, data_type="string"):
    df = create_df(spark, [(value,) for value in values], f"cell {data_type}")
    return [row[0] for row in df.select(function("cell")).collect()]


def reference_parse_number(value):
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value):
        return None
    if Decimal(value).copy_abs() >= Decimal("9999999999.995"):
        return None
    return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)


@batch_settings
@given(
    text_batch_strategy(
        [*text.WHITE_SPACE, "N/A", "null", *"a~éà😀\N{ZERO WIDTH SPACE}"]
    )
)
def test_tidy_strips_unicode_whitespace_and_nulls_missing_value_tokens(spark, values):
    expected = [
        None if v in text.MISSING_VALUE_TOKENS else v.strip() or None for v in values
    ]
    assert apply(spark, text.tidy, values) == expected


def test_padded_missing_value_token_is_not_null(spark):
    values = [None, "", "N/A", " N/A ", "NONE", "a  b"]
    assert apply(spark, text.tidy, values) == [None, None, None, "N/A", "NONE", "a  b"]
    assert apply(spark, text.as_delivered, values) == [
        None,
        None,
        None,
        " N/A ",
        "NONE",
        "a  b",
    ]


@batch_settings
@given(
    text_batch_strategy(
        ["0", "1", "5", "999", "004", ".", ".", "-", "+", "e", "E", ","]
    )
)
def test_number_parsing_matches_reference(spark, values):
    assert apply(spark, parsing.read_number, values) == [
        reference_parse_number(value) for value in values
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_extreme_numbers_does_not_fail_or_hang(spark, ansi):
    values = [
        *("9999999999.994", "9999999999.995", "-0.005", "0.00499999999999999999999"),
        *(
            "1e99999999",
            "1e-99999999",
            "0e50",
            "0.0e99999999999",
            "0" * 60 + "7",
            "1." + "4" * 80,
        ),
        *("12f", "inf", "NaN", "１２", "1\n", "1_000", "0x10", "1e"),
    ]
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply(spark, parsing.read_number, values) == [
            reference_parse_number(value) for value in values
        ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Apia"])
def test_timestamp_parsing_is_strict_in_any_time_zone(spark, zone):
    valid = [
        "2024-02-29",
        "2024-03-10 02:30:00",
        "2011-12-30T23:59:59",
        "0001-01-01",
        "1582-10-10",
    ]
    invalid = [
        *(
            "2023-02-29",
            "0000-01-01",
            "2024",
            "2024-1-1",
            "20240101",
            "2024-01-01 24:00:00",
        ),
        *(
            "2024-01-01 10:00:60",
            "2024-01-01 10:00",
            "2024-01-01T10:00:00Z",
            "2024-01-01\n",
        ),
        "2024-01-01 10:00:00.5",
    ]
    timestamps = [datetime.fromisoformat(value) for value in valid]
    expected = {
        dates.hour_start: [ts.replace(minute=0, second=0) for ts in timestamps],
        dates.date_key: [int(value[:10].replace("-", "")) for value in valid],
        dates.month_label: [value[:7] for value in valid],
        dates.day_name: [dates.DAY_NAMES[ts.weekday()] for ts in timestamps],
        dates.whole_seconds_text: [ts.isoformat(" ") for ts in timestamps],
    }
    with overridden(spark, {"spark.sql.session.timeZone": zone}):
        assert apply(spark, parsing.read_time, valid + invalid) == timestamps + [
            None
        ] * len(invalid)
        for function, values in expected.items():
            assert apply(spark, function, timestamps, "timestamp_ntz") == values


def test_parses_boolean_flags(spark):
    values = ["True", "t", "YES", "1", "False", "N", "0", "on", None]
    assert (
        apply(spark, parsing.read_flag, values) == [True] * 4 + [False] * 3 + [None] * 2
    )
    assert apply(spark, parsing.read_exact_flag, ["True", "False", "TRUE"]) == [
        True,
        False,
        None,
    ]


def test_formats_amounts_without_trailing_fractional_zeros(spark):
    texts = ["3", "120", "-0.5", "36.5", "0", "0.01", "1000000000"]
    assert (
        apply(spark, parsing.shortest_text, map(Decimal, texts), "decimal(12,2)")
        == texts
    )


def test_normalized_values_are_equal_iff_equivalent(spark):
    large_number = "7" * 40
    equivalence_classes = [
        ["3", "3.0", "+03", "3.0000004", "2.9999995"],
        ["0", "-0", "0.00", "-0.0000001"],
        ["2024-01-01", "2024-01-01 00:00:00", "2024-01-01T00:00:00"],
        [large_number, f"+0{large_number}.00"],
        *(
            [value]
            for value in (
                "30",
                "3e0",
                "3.",
                "20240101",
                "2024-02-30",
                "abc",
                "ABC",
                None,
            )
        ),
    ]
    normalized = [
        set(apply(spark, parsing.standard_spelling, values))
        for values in equivalence_classes
    ]
    assert all(len(canonical_forms) == 1 for canonical_forms in normalized)
    assert len(set.union(*normalized)) == len(equivalence_classes)


def test_line_totals_round_half_away_from_zero_and_are_null_on_overflow(spark):
    pairs = [("0.5", "0.01"), ("-0.5", "0.01"), ("0.49", "0.01"), ("9999999999", "101")]
    df = create_df(
        spark,
        [map(Decimal, pair) for pair in pairs],
        "a decimal(12,2), b decimal(12,2)",
    )
    totals = [row[0] for row in df.select(money.line_total("a", "b")).collect()]
    assert totals == [Decimal("0.01"), Decimal("-0.01"), 0, None]


@batch_settings
@given(
    text_batch_strategy(["a", "B", "é", "Ñ", "ß", "ǆ", "2", "-", " ", "'", "\t", "漢"])
)
def test_title_case_matches_python(spark, values):
    actual = apply(spark, lambda name: text.title_case(col(name)), values)
    assert actual == [value.title() for value in values]


@batch_settings
@given(text_batch_strategy(["a", " ", ",", ",", '"', '"', '""', "\\", "é"]))
def test_csv_parsing_matches_strict_python_reader(spark, lines):
    def parse_strict(line):
        try:
            return next(csv.reader([line], strict=True)) or [""]
        except csv.Error:
            return None

    assert apply(spark, formats.csv_fields, lines) == [
        parse_strict(line) for line in lines
    ]
    for line, has_open_quote in zip(
        lines, apply(spark, formats.ends_inside_quotes, lines)
    ):
        consumes_next_line = len(list(csv.reader([line + "\n", "next\n"]))) == 1
        assert has_open_quote or not consumes_next_line


def test_long_csv_line_is_not_truncated(spark):
    line = '"' + 'ab""' * 100_000 + '",' + ",".join(['"x"'] * 20_000)
    assert apply(spark, formats.csv_fields, [line]) == [
        ['ab"' * 100_000] + ["x"] * 20_000
    ]


@batch_settings
@given(
    text_batch_strategy(
        ["{", "}", "{}", '{"a":"x"}', '"a":', '"seal":', '"y"', ",", "[", "]", "1", " "]
    )
)
def test_json_parsing_requires_a_single_complete_object(spark, bodies):
    def is_json_object(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    bodies += [
        "{'a':1}",
        '{"a":"x\n}',
        '{"a":01}',
        '{"a":1,}',
        '{},{"seal":1}]',
        "null",
        "\n{}\n",
    ]
    actual = apply(
        spark,
        lambda name: formats.parse_json_object(name, "a string").isNotNull(),
        bodies,
    )
    assert actual == [is_json_object(body) for body in bodies]


def test_decimals_of_any_length_are_normalized_consistently(spark):
    fractions = (
        "",
        ".0",
        ".50",
        ".0000004",
        ".0000005",
        ".9999995",
        ".1299999",
        ".9999994999",
    )
    integers = [digits * n for digits in ("9", "10") for n in (1, 16, 32, 33, 60)]
    values = [
        sign + integer + fraction
        for sign in ("", "-", "+00")
        for integer in integers
        for fraction in fractions
    ]
    context = Context(prec=200, rounding=ROUND_HALF_UP)
    rounded = (context.quantize(Decimal(value), Decimal("1e-6")) for value in values)
    assert apply(spark, parsing.standard_spelling, values) == [
        f"{context.normalize(n):f}" for n in rounded
    ]
