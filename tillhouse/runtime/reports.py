"""Report DataFrames whose size depends on the number of tables, columns or rules, not rows."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_report_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small, single-partition DataFrame that is written as one file.

    Rows are passed through Arrow, so no Python worker is needed.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
