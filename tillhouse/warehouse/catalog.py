"""Expose published tables as SQL views, with names such as ``mart.fact_order_line``."""

from tillhouse.functions.sql import identifier, literal, literals
from tillhouse.runtime import files
from tillhouse.warehouse.layout import strip_not_null
from tillhouse.warehouse.store import State, StoredTable


def register_views(state: State) -> list[str]:
    """Create or replace a view per Parquet table in the session catalog and return the view names.

    Each layer becomes a database. With a shared metastore, reporting tools can query the views too.
    The views stay pinned to ``state`` until they are registered again.
    """
    names = [name for name, table in state.tables.items() if table.format == "parquet"]
    root = files.qualify_path(state.spark, state.location)
    for layer in sorted({name.partition(".")[0] for name in names}):
        location = literal(f"{root}/{layer}")
        state.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION {location}")
    for name in names:
        view_sql = _build_view_sql(root, state.tables[name])
        state.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {view_sql}")
    return names


def _build_view_sql(location: str, table: StoredTable) -> str:
    columns = ", ".join(
        f"cast({identifier(name) if table.folders else 'NULL'} AS {dtype}) AS {identifier(name)}"
        for name, dtype in strip_not_null(table.columns).items()
    )

    def build_from_clause(folder: str) -> str:
        superseded = literals(map(str, table.superseded.get(folder, ())))
        where_clause = (
            f" WHERE string({table.partition}) NOT IN ({superseded})"
            if superseded
            else ""
        )
        return f"FROM parquet.{identifier(f'{location}/{folder}')}{where_clause}"

    sources = [build_from_clause(folder) for folder in table.folders]
    return " UNION ALL ".join(
        f"SELECT {columns} {source}" for source in sources or ["WHERE false"]
    )
