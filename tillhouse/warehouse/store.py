"""Versioned Parquet storage with atomic multi-table commits.

A job writes new folders and never modifies existing ones. It commits by creating a publication, a
small numbered manifest that lists the folders of every table. Readers use the latest publication,
so a job that fails at any point leaves no visible changes and can safely be rerun.

    <location>/mart/fact_order_line/table_version=v7-3f2a.../order_month=202501/part-...
    <location>/_publications/0000000007.json
"""

import hashlib
import json
import threading
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr

from tillhouse.functions.sql import identifier
from tillhouse.operators import rules
from tillhouse.operators.joins import Batch
from tillhouse.operators.key_checks import KeyCheck, CandidateRows, count_key_violations
from tillhouse.operators.numbering import ROW_INDEX_IN_PARTITION
from tillhouse.runtime import files
from tillhouse.runtime.scratch import COMPACT_PARQUET
from tillhouse.warehouse.layout import Table, strip_not_null

# Each incremental write adds a folder. Above this limit, the smaller half is compacted into one.
MAX_FOLDERS_PER_TABLE = 24
# Row count at which each of a table's key constraints is checked in separate tasks.
SEPARATE_CHECK_ROWS = 1_000_000
# Task t numbers its new rows t, t + stride, t + 2 * stride, ... No stage has this many tasks.
_KEY_STRIDE = 2**22
_VERSION_COLUMN = "table_version"
# This layer has no downstream tables, so writing to it cannot invalidate another job's work.
_REPORTS_PREFIX = "reports."

_writer_locks: dict[str, threading.RLock] = {}
_numbering_lock = threading.Lock()


class ConstraintViolation(Exception):
    """Raised when rows violate a table's constraints. Nothing is published."""

    def __init__(self, table_name: str, violations: Mapping[str, int]):
        self.table_name = table_name
        self.violations = dict(violations)
        details = "; ".join(
            f"{count} rows break '{rule}'" for rule, count in violations.items()
        )
        super().__init__(f"{table_name}: {details}")


class ConcurrentPublication(Exception):
    """Raised when another job publishes first, making this job's base snapshot stale."""


@dataclass(frozen=True)
class StoredTable:
    """The manifest entry for one table.

    ``folders`` maps each folder to its live row count. ``superseded`` lists, per folder, the
    values of the ``partition`` column that a later folder has replaced.
    """

    columns: dict[str, str]
    format: str
    folders: dict[str, int]
    unique_keys: list[list[str]]
    foreign_keys: list[list[str]]
    partition: str | None = None
    superseded: dict[str, list] = field(default_factory=dict)

    @classmethod
    def of(cls, table: Table, folders: dict[str, int]) -> "StoredTable":
        """Build an entry for folders written with the layout of ``table``."""
        unique_keys = [
            list(r.columns) for r in table.rules if isinstance(r, rules.UniqueKey)
        ]
        fk_rules = [r for r in table.rules if isinstance(r, rules.ForeignKey)]
        foreign_keys = [[fk.columns[0], fk.parent, fk.parent_column] for fk in fk_rules]
        partition_col = table.partition and table.partition.column
        return cls(
            dict(table.columns),
            table.format,
            folders,
            unique_keys,
            foreign_keys,
            partition_col,
        )

    def has_layout_of(self, table: Table) -> bool:
        """Return whether the stored schema and partitioning are compatible with ``table``."""
        if table.partition and table.partition.column not in (
            self.partition,
            *self.columns,
        ):
            return False
        return strip_not_null(self.columns) == table.types

    def key_checks(self, name: str) -> list[KeyCheck]:
        """Return the unique and foreign key checks for the table ``name``."""
        return [
            *(KeyCheck(name, tuple(key)) for key in self.unique_keys),
            *(
                KeyCheck(name, (fk_col,), parent, (parent_col,))
                for fk_col, parent, parent_col in self.foreign_keys
            ),
        ]


@dataclass
class State:
    """A snapshot of the warehouse as of one publication. It stays readable after later commits.

    ``marks`` holds high-water marks committed atomically with the tables: the highest surrogate
    keys assigned and the last batch of each stream.
    """

    spark: SparkSession
    location: str
    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)
    _scans: dict[tuple, DataFrame] = field(
        default_factory=dict, compare=False, repr=False
    )

    def table_names(self, layers: Sequence[str]) -> list[str]:
        """Return the stored table names in ``layers`` order, sorted within each layer."""
        names = sorted(self.tables)
        return [
            name for layer in layers for name in names if name.startswith(f"{layer}.")
        ]

    def row_count(self, table: Table | str) -> int:
        """Return the row count recorded at write time, or 0 if the table does not exist."""
        entry = self.tables.get(_get_table_name(table))
        return sum(entry.folders.values()) if entry else 0

    def highest_key(self, table: Table) -> int:
        """Return the highest surrogate key ever stored in ``table``, including deleted rows."""
        return self.marks.get(_key_watermark_name(table), 0)

    def content_id(self, table: Table) -> int:
        """Return a fingerprint shared by states that reference the same files for ``table``."""
        entry = self._entry(table)
        listing = json.dumps([entry.folders, entry.superseded], sort_keys=True)
        return int(hashlib.sha256(listing.encode()).hexdigest()[:15], 16)

    def read(self, table: Table | str, partitions: Sequence | None = None) -> DataFrame:
        """Read a table, optionally restricted to ``partitions``.

        A declared table that has never been written reads as an empty DataFrame.
        """
        name = _get_table_name(table)
        entry = self._entry(table) if isinstance(table, Table) else self.tables[name]
        df = self._scan(name, entry)
        if partitions is not None and entry.folders:
            df = table.partition.only(df, partitions)
        return df.select(*map(identifier, entry.columns))

    def _entry(self, table: Table) -> StoredTable:
        return self.tables.get(table.name) or StoredTable.of(table, {})

    def _scan(self, name: str, entry: StoredTable) -> DataFrame:
        """Read the live rows in the entry's folders, including the version and partition columns."""
        dtypes = {
            identifier(column): dtype
            for column, dtype in strip_not_null(entry.columns).items()
        }
        if not entry.folders:
            null_exprs = (
                f"cast(NULL AS {dtype}) AS {column}" for column, dtype in dtypes.items()
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        # Folders are immutable, so their files only need to be listed once.
        cache_key = (name, *entry.columns, *entry.folders)
        if cache_key not in self._scans:
            self._scans[cache_key] = (
                self.spark.read.schema(", ".join(map(" ".join, dtypes.items())))
                .option("basePath", f"{self.location}/{name.replace('.', '/')}")
                .load(
                    [f"{self.location}/{folder}" for folder in entry.folders],
                    entry.format,
                )
            )
        df = self._scans[cache_key]
        for folder, partition_values in entry.superseded.items():
            in_other_folder = col(_VERSION_COLUMN) != _parse_folder_version(folder)
            df = df.filter(
                in_other_folder | ~col(entry.partition).isin(partition_values)
            )
        return df


@dataclass
class Draft(State):
    """An uncommitted publication. Its writes are visible only to itself until it is published.

    Different tables may be written from different threads.
    """

    base: State | None = None
    time: datetime = field(
        default_factory=lambda: datetime.now(timezone.utc).replace(tzinfo=None)
    )
    # Pending validation by check_keys: whole tables, rows added to partitions, and removed rows.
    _replaced: set[str] = field(default_factory=set)
    _added: list[tuple[Table, Batch, Sequence | None]] = field(default_factory=list)
    _removed: list[tuple[Table, Batch]] = field(default_factory=list)

    def replace(self, table: Table, rows: DataFrame, **metric_exprs: str) -> dict:
        """Overwrite ``table`` with ``rows``.

        Missing or null surrogate keys and load times are generated. Returns the row count under
        ``rows`` and the results of ``metric_exprs``, SQL aggregates evaluated during the write.
        """
        return self._take_over(table, *self._write(table, rows, metric_exprs))

    def replace_gathered(self, table: Table, rows: DataFrame) -> dict:
        """Like ``replace``, but skip the shuffle for rows already clustered by partition."""
        return self._take_over(table, *self._write(table, rows, {}, gathered=True))

    def append(self, table: Table, rows: DataFrame, **metric_exprs: str) -> dict:
        """Append ``rows`` to ``table`` without rewriting existing data; otherwise like ``replace``.

        The new keys are validated against each other and the stored keys before publication.
        """
        return self._append(table, rows, metric_exprs)[1]

    def append_gathered(self, table: Table, rows: DataFrame) -> dict:
        """Like ``append``, but skip the shuffle for rows already clustered by partition."""
        return self._append(table, rows, {}, gathered=True)[1]

    def append_batch(self, table: Table, rows: DataFrame, **metric_exprs: str) -> Batch:
        """Like ``append``, but return the new rows read from storage to avoid recomputing them."""
        folders, metrics = self._append(table, rows, metric_exprs)
        appended_df = self._scan(table.name, StoredTable.of(table, folders)).select(
            table.supplied
        )
        return Batch(appended_df, metrics.pop("rows"), metrics)

    def rewrite(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Sequence | None,
        added: Batch | None = None,
        removed: Batch | None = None,
        carried: DataFrame | None = None,
    ) -> None:
        """Overwrite ``partitions`` of ``table`` with ``rows``, or the whole table if ``None``.

        If both ``added`` (inserted or updated rows) and ``removed`` (deleted rows) are given, only
        their keys are validated. Otherwise the whole table is validated.

        ``carried`` holds additional rows read directly from the table's existing folders. They are
        already clustered by partition and are not shuffled again.
        """
        entry = self._extensible(table)
        folders, _ = self._write(table, rows, {}, carried)
        self._extend(table, self._without(table, entry, partitions), folders)
        if added is None or removed is None:
            self._replaced.add(table.name)
        else:
            self._added.append((table, added, partitions))
            self._removed.append((table, removed))

    def declare(self, table: Table) -> None:
        """Register the key constraints of ``table`` so they are enforced on the stored rows."""
        entry = self._extensible(table)
        declared_entry = replace(
            StoredTable.of(table, entry.folders), superseded=entry.superseded
        )
        if declared_entry.key_checks(table.name) != entry.key_checks(table.name):
            self.tables[table.name] = replace(declared_entry, columns=entry.columns)
            self._replaced.add(table.name)

    def clear(self, table: Table) -> None:
        """Truncate ``table`` and restart its surrogate keys at 1."""
        self.tables[table.name] = StoredTable.of(table, {})
        self.marks.pop(_key_watermark_name(table), None)
        self._replaced.add(table.name)

    def check_keys(self) -> None:
        """Validate the unique and foreign keys affected by writes since the last check."""
        checks = [
            check
            for name, entry in self.tables.items()
            for check in entry.key_checks(name)
            if entry.folders
        ]
        full_checks = [
            check for check in checks if {check.table, check.parent} & self._replaced
        ]
        incremental_checks = [
            candidates
            for check in checks
            if check not in full_checks
            for candidates in self._suspects(check)
        ]
        large_tables = [
            name for name in self.tables if self.row_count(name) >= SEPARATE_CHECK_ROWS
        ]
        if failed_checks := count_key_violations(
            full_checks, self.read, incremental_checks, _KEY_STRIDE, large_tables
        ):
            name = next(iter(failed_checks)).table
            violations = {
                str(check): n
                for check, n in failed_checks.items()
                if check.table == name
            }
            raise ConstraintViolation(name, violations)
        self._replaced, self._added, self._removed = set(), [], []

    def _suspects(self, check: KeyCheck) -> Iterator[CandidateRows]:
        """Yield candidate rows for ``check``: those sharing a key with an added or removed row."""
        for table, added, partitions in self._added:
            if table.name != check.table or not added.count:
                continue
            if check.parent:
                parent_keys = added.renamed(check.columns, check.parent_columns)
                parent_df = parent_keys.near(
                    self.read(check.parent), check.parent_columns
                )
                yield CandidateRows(check, added.rows, parent_df)
            elif set(check.columns) <= set(added.rows.columns):
                can_prune_partitions = (
                    table.partition and table.partition.source in check.columns
                )
                stored_df = self.read(
                    table, partitions if can_prune_partitions else None
                )
                yield CandidateRows(check, added.near(stored_df, check.columns))
        for table, removed in self._removed:
            if table.name == check.parent and removed.count:
                child_keys = removed.renamed(check.parent_columns, check.columns)
                parent_df = removed.near(self.read(table), check.parent_columns)
                yield CandidateRows(
                    check,
                    child_keys.near(self.read(check.table), check.columns),
                    parent_df,
                )

    def _append(
        self,
        table: Table,
        rows: DataFrame,
        metric_exprs: Mapping[str, str],
        gathered: bool = False,
    ) -> tuple[dict[str, int], dict]:
        entry = self._extensible(table)
        partitions_expr = (
            table.partition.values_present if table.partition else "max(int(NULL))"
        )
        metric_exprs = {**metric_exprs, "_partitions": partitions_expr}
        folders, metrics = self._write(table, rows, metric_exprs, gathered=gathered)
        partitions = metrics.pop("_partitions")
        if folders and entry.key_checks(table.name):
            # Newly generated keys exceed all existing keys, so they need no uniqueness check.
            generated_cols = [name for name in table.issued if name not in rows.columns]
            appended_df = self._scan(table.name, StoredTable.of(table, folders)).drop(
                *generated_cols
            )
            self._added.append(
                (table, Batch(appended_df, metrics["rows"], {}), partitions)
            )
        self._extend(table, entry, folders)
        return folders, metrics

    def _take_over(self, table: Table, folders: dict[str, int], metrics: dict) -> dict:
        self.tables[table.name] = StoredTable.of(table, folders)
        self._replaced.add(table.name)
        return metrics

    def _extensible(self, table: Table) -> StoredTable:
        entry = self._entry(table)
        if not entry.has_layout_of(table):
            raise ValueError(
                f"{table.name} is stored in another layout; upgrade it first"
            )
        return replace(entry, partition=table.partition and table.partition.column)

    def _without(
        self, table: Table, entry: StoredTable, partitions: Sequence | None
    ) -> StoredTable:
        """Return the entry without ``partitions``, omitting folders that have no live rows left."""
        if partitions is None or not entry.folders:
            return replace(entry, folders={})
        superseded_df = table.partition.only(self._scan(table.name, entry), partitions)
        folder_by_version = {
            _parse_folder_version(folder): folder for folder in entry.folders
        }
        folders, superseded = dict(entry.folders), dict(entry.superseded)
        for version, partition_value, row_count in (
            superseded_df.groupBy(_VERSION_COLUMN, entry.partition).count().collect()
        ):
            folders[folder_by_version[version]] -= row_count
            superseded[folder_by_version[version]] = sorted(
                [*superseded.get(folder_by_version[version], ()), partition_value]
            )
        folders = {
            folder: row_count for folder, row_count in folders.items() if row_count
        }
        return replace(entry, folders=folders, superseded=superseded)

    def _extend(
        self, table: Table, entry: StoredTable, new_folders: dict[str, int]
    ) -> None:
        folders = entry.folders | new_folders
        if len(folders) > MAX_FOLDERS_PER_TABLE:
            smallest_folders = sorted(folders, key=folders.get)[: len(folders) // 2]
            compaction_entry = replace(
                entry,
                folders={folder: folders.pop(folder) for folder in smallest_folders},
            )
            folders |= self._write(table, self._scan(table.name, compaction_entry), {})[
                0
            ]
        superseded = {
            f: values for f, values in entry.superseded.items() if f in folders
        }
        self.tables[table.name] = replace(entry, folders=folders, superseded=superseded)

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        metric_exprs: Mapping[str, str],
        carried: DataFrame | None = None,
        gathered: bool = False,
    ) -> tuple[dict[str, int], dict]:
        """Write one new folder.

        Keys are generated and rows are counted in the write stage. Spark commits exactly one
        attempt of each write task, so retries cannot duplicate keys or double-count rows.
        """
        partition_exprs = {}
        if table.partition:
            partition_exprs = {table.partition.column: expr(table.partition.expression)}
            rows = rows.withColumns(partition_exprs)
        if partition_exprs and not gathered:
            # Rebalance to avoid small files and to split partitions too large for one task.
            rows = rows.hint("rebalance", table.partition.column)
        if carried is not None:
            rows = rows.unionByName(carried.withColumns(partition_exprs))
        checks = rules.get_row_rules(table.constraints)
        failure_counts_sql = ", ".join(
            f"count(if({check.fails}, 1, NULL))" for check in checks
        )
        observed_exprs = {
            "rows": "count(*)",
            "highest_key": f"max({table.surrogate or 'bigint(NULL)'})",
            "failures": f"array({failure_counts_sql or 0})",
            **metric_exprs,
        }
        folder = f"{table.name.replace('.', '/')}/{_VERSION_COLUMN}=v{self.number}-{uuid.uuid4().hex}"
        partition_cols = [table.partition.column] if table.partition else []
        observation = Observation()
        (
            self._complete(table, rows)
            .observe(
                observation,
                *(expr(f"{sql} AS `{n}`") for n, sql in observed_exprs.items()),
            )
            .selectExpr(
                *map(identifier, dict.fromkeys([*table.columns, *partition_cols]))
            )
            .write.partitionBy(partition_cols)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            .options(**(COMPACT_PARQUET if table.format == "parquet" else {}))
            .save(f"{self.location}/{folder}", table.format)
        )
        metrics = observation.get
        if violations := {
            check.name: n for check, n in zip(checks, metrics.pop("failures")) if n
        }:
            raise ConstraintViolation(table.name, violations)
        if (max_key := metrics.pop("highest_key")) is not None:
            self.marks[_key_watermark_name(table)] = max(
                max_key, self.marks.get(_key_watermark_name(table), max_key)
            )
        return ({folder: metrics["rows"]} if metrics["rows"] else {}), metrics

    def _complete(self, table: Table, rows: DataFrame) -> DataFrame:
        """Cast to the declared types, and fill in missing surrogate keys and load times."""
        first_key_expr = f"{self.highest_key(table) + 1}L + spark_partition_id()"
        defaults = {
            table.surrogate: f"{first_key_expr} + {ROW_INDEX_IN_PARTITION} * {_KEY_STRIDE}",
            table.load_time: f"timestamp_ntz'{self.time.isoformat()}'",
        }
        exprs = {name: identifier(name) for name in rows.columns}
        for name in table.issued:
            exprs[name] = f"coalesce({exprs.get(name, 'NULL')}, {defaults[name]})"
        for name, dtype in table.types.items():
            exprs[name] = f"cast({exprs.get(name, identifier(name))} AS {dtype})"
        return rows.selectExpr(
            *(f"{sql} AS {identifier(name)}" for name, sql in exprs.items())
        )


@dataclass(frozen=True)
class Warehouse:
    """A warehouse on shared storage accessible to the whole cluster."""

    spark: SparkSession
    location: str

    def state(self) -> State:
        """Return the latest published state, or an empty state if there is none."""
        return self._state(self._last_number())

    def read(self, table: Table | str) -> DataFrame:
        """Read a table from the latest publication. Use ``state`` for consistent multi-table reads."""
        return self.state().read(table)

    @contextmanager
    def publication(self, take_turns: bool = True) -> Iterator[Draft]:
        """Yield a draft, and publish it if the block exits normally and all constraints hold.

        With ``take_turns``, a lock serializes the jobs and streams of one application; reports may
        skip it. Concurrent commits are merged if the two sides wrote different tables and one of
        them wrote only reports. Otherwise :class:`ConcurrentPublication` is raised.
        """
        writer_lock = _writer_locks.setdefault(self.location, threading.RLock())
        with writer_lock if take_turns else nullcontext():
            base = self.state()
            contents = dict(base.tables), dict(base.marks)
            draft = Draft(
                self.spark, self.location, base.number + 1, *contents, base=base
            )
            yield draft
            draft.check_keys()
            self._publish(draft)

    def unused_folders(self, kept_publications: int = 2) -> list[str]:
        """Return the folders not referenced by the last ``kept_publications`` publications.

        They hold old versions and the output of failed jobs. Delete them only when no job is running.
        """
        latest_number = self._last_number()
        # For each referenced folder, the partitions superseded in every publication that lists it.
        superseded_by_version: dict[str, set[str]] = {}
        for number in range(
            max(latest_number - kept_publications, 0) + 1, latest_number + 1
        ):
            for entry in self._state(number).tables.values():
                for folder in entry.folders:
                    partition_dirs = {
                        f"{entry.partition}={v}"
                        for v in entry.superseded.get(folder, ())
                    }
                    superseded_by_version.setdefault(
                        _parse_folder_version(folder), partition_dirs
                    ).intersection_update(partition_dirs)
        unused_paths = []
        for path in files.glob_paths(
            self.spark, f"{self.location}/*/*/{_VERSION_COLUMN}=*"
        ):
            partition_dirs = superseded_by_version.get(_parse_folder_version(path))
            unused_paths += (
                [path]
                if partition_dirs is None
                else [f"{path}/{subdir}" for subdir in sorted(partition_dirs)]
            )
        return unused_paths

    def _publish(self, draft: Draft) -> None:
        while True:
            tables = {
                name: asdict(entry) for name, entry in sorted(draft.tables.items())
            }
            manifest = json.dumps({"tables": tables, "marks": draft.marks}, indent=1)
            try:
                with _numbering_lock:
                    return files.create_text_atomically(
                        self.spark, self._path(draft.number), manifest
                    )
            except FileExistsError:
                _rebase(draft, self.state())

    def _path(self, number: int) -> str:
        return f"{self.location}/_publications/{number:010}.json"

    def _last_number(self) -> int:
        """Find the latest publication number by exponential search.

        Publications are numbered without gaps, so no directory listing is needed.
        """

        def is_unused(number: int) -> bool:
            return not files.exists(self.spark, self._path(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def _state(self, number: int) -> State:
        if not number:
            return State(self.spark, self.location)
        manifest = json.loads(files.read_text(self.spark, self._path(number)))
        tables = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        return State(self.spark, self.location, number, tables, manifest["marks"])


def _rebase(draft: Draft, latest: State) -> None:
    """Rebase the draft onto ``latest``, raising :class:`ConcurrentPublication` on conflict."""

    def get_changed_names(before: Mapping, after: Mapping) -> set[str]:
        return {
            name for name in {*before, *after} if before.get(name) != after.get(name)
        }

    base = draft.base
    draft_changes, concurrent_changes = (
        get_changed_names(base.tables, state.tables)
        | get_changed_names(base.marks, state.marks)
        for state in (draft, latest)
    )
    reports_only = any(
        all(name.startswith(_REPORTS_PREFIX) for name in changes)
        for changes in (draft_changes, concurrent_changes)
    )
    if (
        draft_changes & concurrent_changes
        or not reports_only
        or latest.number < draft.number
    ):
        raise ConcurrentPublication(
            f"publication {draft.number} appeared meanwhile; run again"
        )
    for pending, published in (
        (draft.tables, latest.tables),
        (draft.marks, latest.marks),
    ):
        for name in concurrent_changes:
            pending.pop(name, None)
        pending.update(
            {name: published[name] for name in concurrent_changes & published.keys()}
        )
    draft.base, draft.number = latest, latest.number + 1


def _parse_folder_version(folder: str) -> str:
    return folder.rpartition("=")[2]


def _get_table_name(table: Table | str) -> str:
    return table.name if isinstance(table, Table) else table


def _key_watermark_name(table: Table) -> str:
    return f"{table.name}.{table.surrogate}"
