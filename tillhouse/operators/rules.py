"""Declarative table validation rules, evaluated as aggregations.

The same rules serve as data quality checks, which report violations, and as constraints, which
reject them. All row-level rules share one scan; each uniqueness or foreign key rule adds one
shuffle of its pre-aggregated key columns.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.functions.money import percent
from tillhouse.functions.sql import literal, literals
from tillhouse.functions.text import id_pattern
from tillhouse.operators.fingerprints import build_duplicate_key_filter
from tillhouse.operators.joins import Sieve
from tillhouse.operators.selection import top_per_group, union_all

SqlParser = Callable[[str], str]


@dataclass(frozen=True)
class Rule:
    """A row-level validation rule.

    Attributes:
        columns: The columns whose values are reported for a failing row.
        fails: SQL condition matching the rows that violate the rule.
        skips: SQL condition matching the rows excluded from validation.
    """

    name: str
    columns: tuple[str, ...]
    fails: str = "false"
    skips: str = "false"


@dataclass(frozen=True)
class UniqueKey(Rule):
    """A rule that also fails every row whose key in ``columns`` is duplicated."""


@dataclass(frozen=True, kw_only=True)
class ForeignKey(Rule):
    """A rule that fails every row with no match in ``parent_column`` of the ``parent`` table."""

    parent: str
    parent_column: str


def not_null(column: str) -> Rule:
    """Require a non-null value in every row."""
    return Rule(f"{column} is not null", (column,), fails=f"{column} IS NULL")


def parseable(column: str, description: str, read: SqlParser) -> Rule:
    """Require every value to parse to non-null using the SQL expression built by ``read``."""
    return Rule(f"{column} {description}", (column,), fails=f"({read(column)}) IS NULL")


def value_rule(
    column: str, description: str, predicate: str, read: SqlParser = str
) -> Rule:
    """Require values to satisfy a predicate such as ``>= 0``, skipping null and unparseable ones."""
    value_sql = f"({read(column)})"
    return Rule(
        f"{column} {description}",
        (column,),
        f"NOT ({value_sql} {predicate})",
        f"{value_sql} IS NULL",
    )


def non_negative(column: str, read: SqlParser = str) -> Rule:
    """Require values to be at least 0."""
    return value_rule(column, "is non-negative", ">= 0", read)


def between(column: str, low: int, high: int) -> Rule:
    """Require values to be between ``low`` and ``high``, inclusive."""
    return value_rule(
        column, f"is between {low} and {high}", f"BETWEEN {low} AND {high}"
    )


def one_of(column: str, allowed: Iterable[str]) -> Rule:
    """Require values to exactly match one of the allowed strings."""
    return value_rule(column, "is valid", f"IN ({literals(allowed)})")


def matches_id(column: str, prefix: str, min_digits: int) -> Rule:
    """Require values to consist of ``prefix`` followed by at least ``min_digits`` digits."""
    pattern = literal(id_pattern(prefix, min_digits))
    return value_rule(column, f"matches {prefix}{'#' * min_digits}", f"RLIKE {pattern}")


def satisfies(name: str, columns: Sequence[str], condition: str) -> Rule:
    """Require a SQL condition to be true for every row. A null result fails."""
    return Rule(name, tuple(columns), fails=f"({condition}) IS NOT TRUE")


def unique(column: str) -> UniqueKey:
    """Require unique values. Nulls are skipped."""
    return UniqueKey(f"{column} is unique", (column,), skips=f"{column} IS NULL")


def unique_together(name: str, columns: Sequence[str]) -> UniqueKey:
    """Require a unique composite key, using null-safe equality."""
    return UniqueKey(name, tuple(columns))


def primary_key(column: str) -> UniqueKey:
    """Require a unique, non-null value in every row."""
    return UniqueKey(f"{column} is a primary key", (column,), fails=f"{column} IS NULL")


def foreign_key(column: str, parent: str, parent_column: str) -> ForeignKey:
    """Require values to exist in the parent table. Nulls are skipped."""
    return ForeignKey(
        f"{column} is in {parent}",
        (column,),
        skips=f"{column} IS NULL",
        parent=parent,
        parent_column=parent_column,
    )


def get_row_rules(rules: Iterable[Rule]) -> list[Rule]:
    """Return the rules that can be evaluated on each row independently."""
    return [rule for rule in rules if not isinstance(rule, UniqueKey | ForeignKey)]


def get_key_rules(rules: Iterable[Rule]) -> list[Rule]:
    """Return the rules that require grouping by a key."""
    return [rule for rule in rules if isinstance(rule, UniqueKey | ForeignKey)]


def build_duplicate_filters(df: DataFrame, rules: Iterable[Rule]) -> dict[Rule, Sieve]:
    """Build a prefilter that selects candidate duplicates for each :func:`unique_together` rule.

    These let :func:`evaluate` and :func:`get_failure_samples` shuffle only the candidates' keys.
    """
    return {
        rule: build_duplicate_key_filter(df, rule.columns)
        for rule in rules
        if rule == unique_together(rule.name, rule.columns)
    }


def evaluate(
    df: DataFrame,
    rules: Sequence[Rule],
    *,
    by: Sequence[str] = (),
    parents: Mapping[str, DataFrame] | None = None,
    sieves: Mapping[Rule, Sieve] | None = None,
) -> DataFrame:
    """Evaluate the rules and return one row per rule, or per rule and ``by`` group.

    Columns: ``rule``, ``success``, ``element_count`` (all rows), ``missing_count`` (skipped rows),
    ``unexpected_count`` (failing rows) and ``unexpected_percent`` (of the non-skipped rows).
    ``parents`` holds the tables referenced by foreign keys, and ``sieves`` holds the prefilters
    from :func:`build_duplicate_filters`.
    """
    result_dfs = [
        _evaluate_key_rule(_candidates(df, rule, sieves), rule, by, parents or {})
        for rule in get_key_rules(rules)
    ]
    prefiltered_rules = [rule for rule in rules if rule in (sieves or {})]
    if scan_rules := get_row_rules(rules) + prefiltered_rules:
        result_dfs.append(_evaluate_row_rules(df, scan_rules, by))
    counts_df = union_all(result_dfs)
    if prefiltered_rules:
        # A prefiltered rule gets its row count from the scan and its failures from the key grouping.
        metrics = ("element_count", "missing_count", "unexpected_count")
        counts_df = counts_df.groupBy(*by, "rule").agg(
            *(F.max(name).alias(name) for name in metrics)
        )
    return counts_df.select(
        *by,
        "rule",
        expr("unexpected_count = 0 AS success"),
        "element_count",
        "missing_count",
        "unexpected_count",
        percent("unexpected_count", "element_count - missing_count").alias(
            "unexpected_percent"
        ),
    )


def get_failure_samples(
    df: DataFrame,
    rules: Sequence[Rule],
    position_col: str,
    limit: int = 20,
    parents: Mapping[str, DataFrame] | None = None,
    sieves: Mapping[Rule, Sieve] | None = None,
) -> DataFrame:
    """Return each rule's first failures by ``position_col`` as (rule, sample_rank, position, value).

    Key rules report each violating key once, at its first position.
    """
    min_position_sql = f"min({position_col}) AS _position"
    failure_dfs = [
        _flag_failed_keys(
            _candidates(df, rule, sieves), rule, (), parents or {}, min_position_sql
        )
        .filter("_failed")
        .selectExpr(
            "_position",
            f"{literal(rule.name)} AS rule",
            f"{_sample_value_sql(rule)} AS value",
        )
        for rule in get_key_rules(rules)
    ]
    if row_rules := get_row_rules(rules):
        stack_args = ", ".join(
            f"{literal(rule.name)}, {rule.fails}, {_sample_value_sql(rule)}"
            for rule in row_rules
        )
        failure_dfs.append(
            df.selectExpr(
                f"{position_col} AS _position",
                f"stack({len(row_rules)}, {stack_args}) AS (rule, _failed, value)",
            )
            .filter("_failed")
            .drop("_failed")
        )
    samples_df = top_per_group(
        union_all(failure_dfs), ["rule"], ["_position"], limit, "sample_rank"
    )
    return samples_df.selectExpr(
        "rule", "sample_rank", "bigint(_position) AS position", "value"
    )


def _candidates(
    df: DataFrame, rule: Rule, sieves: Mapping[Rule, Sieve] | None
) -> DataFrame:
    return sieves[rule].near(df) if sieves and rule in sieves else df


def _evaluate_row_rules(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str]
) -> DataFrame:
    results_sql = ", ".join(f"""struct(
            {literal(rule.name)} AS rule,
            count(*) AS element_count,
            count(if({rule.skips}, 1, NULL)) AS missing_count,
            count(if({rule.fails}, 1, NULL)) AS unexpected_count)""" for rule in rules)
    aggregated_df = df.groupBy(*by).agg(expr(f"array({results_sql}) AS _results"))
    return aggregated_df.selectExpr(*by, "inline(_results)")


def _evaluate_key_rule(
    df: DataFrame, rule: Rule, by: Sequence[str], parents: Mapping[str, DataFrame]
) -> DataFrame:
    return (
        _flag_failed_keys(df, rule, by, parents)
        .groupBy(*by)
        .agg(
            expr(f"{literal(rule.name)} AS rule"),
            expr("coalesce(sum(_rows), 0) AS element_count"),
            expr(f"coalesce(sum(if({rule.skips}, _rows, 0)), 0) AS missing_count"),
            expr("coalesce(sum(if(_failed, _rows, 0)), 0) AS unexpected_count"),
        )
    )


def _flag_failed_keys(
    df: DataFrame,
    rule: Rule,
    by: Sequence[str],
    parents: Mapping[str, DataFrame],
    *extra_aggs: str,
) -> DataFrame:
    """Return one row per distinct key, with a ``_rows`` count and a ``_failed`` flag."""
    keys_df = df.groupBy(*by, *rule.columns).agg(
        *map(expr, ("count(*) AS _rows", *extra_aggs))
    )
    violation_sql = "_rows > 1"
    if isinstance(rule, ForeignKey):
        parent_keys_df = (
            parents[rule.parent]
            .selectExpr(f"{rule.parent_column} AS _member")
            .distinct()
        )
        keys_df = keys_df.join(
            parent_keys_df, expr(f"{rule.columns[0]} = _member"), "left"
        )
        violation_sql = "_member IS NULL"
    return keys_df.selectExpr(
        "*", f"NOT ({rule.skips}) AND ({violation_sql} OR {rule.fails}) AS _failed"
    )


def _sample_value_sql(rule: Rule) -> str:
    if len(rule.columns) == 1:
        return f"string({rule.columns[0]})"
    return f"to_json(struct({', '.join(rule.columns)}))"
