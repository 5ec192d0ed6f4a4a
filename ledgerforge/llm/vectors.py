"""Vectors of a table as integer matrices, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors worked on at once.
ROWS = 2048
#: Integers are held below this size, so that their products stay exact.
LARGEST = 1 << 28


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> tuple[DataFrame, int]:
    """The rows that can be compared with each other, and their number of components.

    Rows go whose vector is NULL or empty or holds a NULL, NaN or infinite component, and
    rows of another length than most.
    """
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    found = vectors.where(F.size(column) > 0).where(F.forall(column, finite))
    usual = found.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    width = usual["size"] if usual else 0
    return found.where(F.size(column) == width), width


def floored(column: pa.ListArray, width: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of all components as a matrix of longs, one row for each vector."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(scale * values), -LARGEST, LARGEST).astype(np.int64).reshape(-1, width)


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS))


def summed(vectors: DataFrame, size: int, kind: str, measure: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` over all batches: ``size`` numbers of type ``kind``.

    Each task adds up its own batches; Spark adds up the tasks, place by place.  Only the
    sums reach the driver.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(batch) for batch in in_slices(batches))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total.reshape(-1))], ["place", "value"])

    sums = vectors.mapInArrow(partial, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    found = np.zeros(size, np.int64 if kind == "long" else np.float64)
    found[sums["place"].to_numpy(np.int64)] = sums["value"].to_numpy()
    return found
