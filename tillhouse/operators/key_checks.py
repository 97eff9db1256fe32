"""Validate unique and foreign key constraints across many tables in a single aggregation."""

from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.operators.selection import union_all


@dataclass(frozen=True)
class KeyCheck:
    """A uniqueness check on ``columns``, or a foreign key check if ``parent`` is set.

    Null single-column keys are skipped. Composite keys use null-safe equality.
    """

    table: str
    columns: tuple[str, ...]
    parent: str | None = None
    parent_columns: tuple[str, ...] = ()

    def __str__(self) -> str:
        description = f"is in {self.parent}" if self.parent else "is unique"
        return f"{', '.join(self.columns)} {description}"


@dataclass(frozen=True)
class CandidateRows:
    """The subset of rows that could violate a check, plus candidate parents for a foreign key."""

    check: KeyCheck
    rows: DataFrame
    parents: DataFrame | None = None


def count_key_violations(
    checks: Sequence[KeyCheck],
    read_table: Callable[[str], DataFrame],
    candidates: Sequence[CandidateRows] = (),
    stride: int = 1,
    large: Collection[str] = (),
) -> dict[KeyCheck, int]:
    """Return the violating row count for each check that fails on full tables or ``candidates``.

    Each table is scanned once for all of its checks, and its keys are aggregated into bitmaps
    before the shuffle. Violations are counted only for the checks that the bitmaps flag. Integer
    keys are compared by value and all other keys by a 128-bit hash; the probability of a
    collision among a trillion keys is about 1 in 10^15.

    ``stride``, a power of two, is the typical gap between the unique integer keys of adjacent
    rows. It affects only bitmap density, not the result.

    Tables in ``large`` are scanned once per key instead. This takes more tasks, but each task
    aggregates one kind of key, so its bitmaps mostly fit in the CPU cache.
    """
    specs_by_table = defaultdict(list)
    for index, check in enumerate(checks):
        specs_by_table[check.table].append((index, check.columns, 1))
        if check.parent:
            specs_by_table[check.parent].append((index, check.parent_columns, 0))
    entry_dfs = []
    for table, key_specs in specs_by_table.items():
        rows = read_table(table)
        scans = [[spec] for spec in key_specs] if table in large else [key_specs]
        entry_dfs += [_key_entries(rows, scan_specs) for scan_specs in scans]
    for index, candidate in enumerate(candidates, len(checks)):
        entry_dfs.append(
            _key_entries(candidate.rows, [(index, candidate.check.columns, 1)])
        )
        if candidate.check.parent:
            entry_dfs.append(
                _key_entries(
                    candidate.parents, [(index, candidate.check.parent_columns, 0)]
                )
            )
    if not entry_dfs:
        return {}

    all_checks = [*checks, *(candidate.check for candidate in candidates)]
    foreign_key_flags = ", ".join(str(check.parent is not None) for check in all_checks)
    keys = union_all(entry_dfs)
    needs_parent = f"array({foreign_key_flags})[check_no]"
    if not (flagged_checks := _checks_in_doubt(keys, needs_parent, stride)):
        return {}
    violations_df = (
        keys.filter(col("check_no").isin(flagged_checks))
        .groupBy("check_no", "high", "low")
        .agg(
            F.expr("sum(checked) AS key_rows"), F.expr("min(checked) = 0 AS has_parent")
        )
        .filter(f"if({needs_parent}, NOT has_parent, key_rows > 1)")
        .groupBy("check_no")
        .agg(F.sum("key_rows"))
    )
    violation_counts: Counter[KeyCheck] = Counter()
    for index, rows in sorted(violations_df.collect()):
        violation_counts[all_checks[index]] += rows
    return dict(violation_counts)


def _checks_in_doubt(keys: DataFrame, needs_parent: str, stride: int) -> list[int]:
    """Return the indexes of all failing checks, plus rare false positives from 64-bit collisions.

    Six bits of a key select a bit position in a 64-bit word, and the rest identify the word. Keys
    are unique if the number of set bits equals the row count. A foreign key holds if every bit set
    by a child row is also set by a parent row.
    """
    shift = f"if({needs_parent}, 0, {stride.bit_length() - 1})"
    # Hashed unique keys are too sparse to share words; always using bit 0 compresses better.
    bit_position = (
        f"if({needs_parent} OR high = 0, int(shiftright(low, {shift}) & 63), 0)"
    )
    bits_df = keys.selectExpr(
        "check_no",
        "checked",
        f"if({needs_parent}, high, 0L) AS high",
        f"low & ~shiftleft(63L, {shift}) AS word",
        f"shiftleft(1L, {bit_position}) AS bit",
    )
    bitmaps_df = bits_df.groupBy("check_no", "high", "word").agg(
        F.expr(f"sum(if({needs_parent}, 0, checked)) AS key_rows"),
        F.expr("bit_or(if(checked = 1, bit, 0L)) AS used"),
        F.expr("bit_or(if(checked = 0, bit, 0L)) AS offered"),
    )
    flagged_df = bitmaps_df.filter(
        f"if({needs_parent}, (used & ~offered) != 0, key_rows > bit_count(used))"
    )
    return [row.check_no for row in flagged_df.select("check_no").distinct().collect()]


def _key_entries(
    rows: DataFrame, key_specs: Sequence[tuple[int, Sequence[str], int]]
) -> DataFrame:
    """Return one key entry per row and check; ``checked`` is 0 for parent-side entries."""
    dtypes = dict(rows.dtypes)

    def build_entry_exprs(
        check_no: int, columns: Sequence[str], checked: int
    ) -> list[str]:
        if len(columns) == 1:
            key = columns[0]
            check_no_sql = f"if({key} IS NULL, NULL, {check_no})"
        else:
            # xxhash64 skips nulls, so include a null indicator for each column.
            key = ", ".join(f"{column}, {column} IS NULL" for column in columns)
            check_no_sql = str(check_no)
        if dtypes.get(key) in ("int", "bigint"):
            return [check_no_sql, "0L", f"bigint({key})", str(checked)]
        return [
            check_no_sql,
            f"xxhash64(1, {key})",
            f"xxhash64(2, {key})",
            str(checked),
        ]

    exprs = [expr for spec in key_specs for expr in build_entry_exprs(*spec)]
    if len(key_specs) > 1:
        exprs = [f"stack({len(key_specs)}, {', '.join(exprs)})"]
    entries_df = rows.selectExpr(*exprs).toDF("check_no", "high", "low", "checked")
    return entries_df.filter("check_no IS NOT NULL")
