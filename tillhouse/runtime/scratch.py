"""Materialise intermediate results in the cluster's shared checkpoint directory.

The results survive executor loss. All data is written under a randomly named directory owned by
this process, and only directories created by this module are ever deleted.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime import files

# Stronger compression plus Parquet v2 delta encodings, which suit IDs, positions and timestamps.
COMPACT_PARQUET = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    # A dictionary larger than the CPU cache is slow both to build and to read.
    "parquet.dictionary.page.size": str(128 * 1024),
    # A row group cannot be split across tasks, and this size already holds 500,000 rows.
    "parquet.block.size": str(8 * 1024 * 1024),
}

_run_folders: dict[tuple[str, str | None], str] = {}
_run_folders_lock = threading.Lock()
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage that is deleted when the Spark application exits."""
    return f"{_get_or_create_run_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, compact: bool = False
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, truncating their lineage.

    ``spark`` is the session to read with and defaults to the session of ``rows``.
    ``compact`` produces smaller files at the cost of a slightly slower write.
    """
    spark = spark or rows.sparkSession
    folder = new_scratch_path(spark, "rows")
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    rows.write.options(**(COMPACT_PARQUET if compact else {})).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialised in the block on exit, so streaming jobs do not accumulate it."""
    tracked_folders: list[str] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            fs, hadoop_path = files.get_filesystem_and_path(spark, folder)
            fs.delete(hadoop_path, True)


def _get_or_create_run_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    run_key = (sc.applicationId, base_dir)
    with _run_folders_lock:
        if run_key not in _run_folders:
            folder = f"{base_dir or _local_fallback_dir(sc.master)}/tillhouse-{uuid.uuid4().hex}"
            fs, hadoop_path = files.get_filesystem_and_path(spark, folder)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _run_folders[run_key] = folder
        return _run_folders[run_key]


def _local_fallback_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return tempfile.gettempdir()
