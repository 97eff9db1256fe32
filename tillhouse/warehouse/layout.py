"""Classes for declaring a warehouse table's schema, keys and partitioning."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.operators.rules import ForeignKey, Rule, not_null

_NOT_NULL_SUFFIX = " not null"


@dataclass(frozen=True)
class Partition:
    """A table's partition column, derived from ``source`` by a SQL expression.

    It is either the table's last column or, if the table does not declare it, hidden from readers.
    """

    column: str
    expression: str
    source: str | None = None

    @property
    def values_present(self) -> str:
        """A SQL aggregate expression that collects the distinct partition values of its input."""
        return f"collect_set({self.expression})"

    def only(self, df: DataFrame, values: Sequence) -> DataFrame:
        """Filter a stored table to the given partition values; other partitions are pruned."""
        return df.filter(df[self.column].isin(list(values)))


@dataclass(frozen=True)
class Table:
    """A table definition: its schema, storage layout and column roles.

    Attributes:
        name: Qualified name, as ``layer.table``.
        columns: Mapping of column name to SQL type, followed by ``not null`` if required.
        key: Merge key columns, used to match incoming rows to stored rows.
        position: Column with the row's position in its source, used to order rows with equal keys.
        surrogate: Surrogate key column. Keys are assigned once per row and never reused.
        consecutive_keys: Assign surrogate keys without gaps, at the cost of sorting new rows.
        load_time: Column with the timestamp of the load that last changed the row.
        rules: Constraints other than ``not null``. A table that violates one is not published.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    position: str | None = None
    surrogate: str | None = None
    consecutive_keys: bool = False
    load_time: str | None = None
    rules: tuple[Rule, ...] = ()
    partition: Partition | None = None
    format: str = "parquet"

    @property
    def layer(self) -> str:
        """The layer prefix of the qualified table name."""
        return self.name.partition(".")[0]

    @property
    def types(self) -> dict[str, str]:
        """Mapping of column name to SQL type, without ``not null``."""
        return strip_not_null(self.columns)

    @property
    def constraints(self) -> list[Rule]:
        """All constraints that stored rows must satisfy, including ``not null``."""
        required = [
            name
            for name, dtype in self.columns.items()
            if dtype.endswith(_NOT_NULL_SUFFIX)
        ]
        return [*map(not_null, required), *self.rules]

    @property
    def issued(self) -> list[str]:
        """The columns that the warehouse generates for new rows and preserves in unchanged rows."""
        return [name for name in (self.surrogate, self.load_time) if name]

    @property
    def supplied(self) -> list[str]:
        """The input columns that a job must provide."""
        generated = {*self.issued, self.partition and self.partition.column}
        return [name for name in self.columns if name not in generated]

    @property
    def input_schema(self) -> str:
        """The schema of the input columns as a DDL string."""
        dtypes = self.types
        return ", ".join(f"{name} {dtypes[name]}" for name in self.supplied)

    @property
    def compared(self) -> list[str]:
        """The columns compared to detect whether a row needs an update."""
        fk_cols = [
            rule.columns[0] for rule in self.rules if isinstance(rule, ForeignKey)
        ]
        return [
            name
            for name in self.supplied
            if name not in {*self.key, self.position, *fk_cols}
        ]


def strip_not_null(columns: Mapping[str, str]) -> dict[str, str]:
    """Return the column types with any ``not null`` suffix removed."""
    return {
        name: dtype.removesuffix(_NOT_NULL_SUFFIX) for name, dtype in columns.items()
    }
