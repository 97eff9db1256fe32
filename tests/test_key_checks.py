"""Tests that bitset-based key checks still report exact violation counts."""

from unittest.mock import patch

import pytest

from tillhouse.operators import key_checks
from tillhouse.operators.key_checks import KeyCheck, count_key_violations

NUMBER = KeyCheck("lines", ("number",))
PAIR = KeyCheck("lines", ("code", "link"))
LINK_KEY_CHECK = KeyCheck("lines", ("link",), "members", ("link",))
CODE_KEY_CHECK = KeyCheck("lines", ("code",), "members", ("code",))


@pytest.mark.parametrize("stride", [1, 2**22])
@pytest.mark.parametrize(
    ("extra", "expected"),
    [
        ("(NULL, NULL, 0), (NULL, '0', NULL)", {}),
        ("(0, '1', 0), (0, '2', 0)", {NUMBER: 3}),
        ("(NULL, '-1', -2)", {PAIR: 2}),
        ("(NULL, '1', -3), (NULL, 'x', 3)", {LINK_KEY_CHECK: 2, CODE_KEY_CHECK: 1}),
    ],
)
def test_only_failing_checks_fall_back_to_per_key_counts(
    spark, stride, extra, expected
):
    dimension_df = spark.range(-200, 200).selectExpr(
        f"id * {stride} AS number", "string(id) AS code", "2 * id AS link"
    )
    tables = {
        "members": dimension_df,
        "lines": dimension_df.union(spark.sql(f"VALUES {extra}")),
    }
    checks = [NUMBER, PAIR, LINK_KEY_CHECK, CODE_KEY_CHECK]
    flagged_indices = []
    precheck = key_checks._checks_in_doubt

    def precheck_spy(*args):
        flagged_indices.extend(precheck(*args))
        return flagged_indices

    with patch.object(key_checks, "_checks_in_doubt", precheck_spy):
        assert count_key_violations(checks, tables.get, stride=stride) == expected
    assert {checks[index] for index in flagged_indices} == set(expected)
