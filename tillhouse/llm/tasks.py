"""Utilities for running NumPy and Arrow code inside Spark tasks."""

import io
import threading
from collections.abc import Callable, Iterator
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tillhouse.llm.frames import null_to_empty
from tillhouse.runtime import files, scratch

CHUNK_BYTES = 1 << 20
# Spark's default Arrow batch size suits small rows. With full documents, each task would use
# hundreds of megabytes of off-heap memory in both the JVM and the Python worker.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_LIBRARY = Path(__file__).parents[1]
_shipped_apps: set[str] = set()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application.

    This is a no-op if the library was submitted as an archive, since the executors already have it.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_apps or not _LIBRARY.is_dir():
            return
        zip_buffer = io.BytesIO()
        with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source in _LIBRARY.rglob("*.py"):
                archive.write(source, source.relative_to(_LIBRARY.parent))
        path = files.qualify_path(
            spark, scratch.new_scratch_path(spark, "library") + ".zip"
        )
        fs, hadoop_path = files.get_filesystem_and_path(spark, path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(zip_buffer.getvalue())
        finally:
            stream.close()
        sc.addPyFile(path)
        _shipped_apps.add(sc.applicationId)


def chunks(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size exceeds ``limit`` by at most one row."""
    end_offsets = np.cumsum(sizes.to_numpy(), dtype=np.int64)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // limit)) + 1).tolist(),
        len(end_offsets),
    ]
    return map(slice, boundaries, boundaries[1:])


def per_text(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    text_col: str = "text",
    extra_cols: tuple[Column, ...] = (),
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to ``text_col`` as an Arrow UDF and return a column of ``return_type``.

    To bound memory usage, ``func`` receives complete texts in chunks of about ``chunk_bytes`` of
    valid UTF-8, followed by the corresponding rows of ``extra_cols``. Null texts are passed as
    empty strings. Sets the session's Arrow batch size to ``BATCH_BYTES`` if it is not configured.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        slices = chunks(pc.binary_length(columns[0]), chunk_bytes)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in slices]
        )

    # The UDF is deterministic. It is marked otherwise only to stop Spark duplicating it in filters.
    text_udf = arrow_udf(apply_in_chunks, return_type).asNondeterministic()
    return text_udf(make_valid_utf8(null_to_empty(text_col)), *extra_cols)


def texts_to_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ``texts`` as a contiguous byte buffer and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a binary array. Inverse of :func:`texts_to_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
