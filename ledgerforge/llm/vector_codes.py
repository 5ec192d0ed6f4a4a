"""Compression of embeddings to short codes: a small codebook for each part of the vector.

Codebooks are fitted by repeated assignment and averaging, all in integers, so the result
is the same on any cluster.  Every part of every vector carries a lower bound on its
distance to the entries it isn't assigned to, and the round in which that bound was
measured.  The codebooks of all rounds are kept, so a bound is lowered by how far an entry
has moved since then as the crow flies: the norm of the sum of its moves, which is never
more than the sum of their norms.  A part is compared with all entries again only where
the lowered bound no longer proves that its own entry is the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.staging import stage
from ledgerforge.llm.vectors import floored, in_slices, summed, usable_vectors

SCALE = 256
#: Bounds are floating-point numbers; one has to win by more than this share to count.
MARGIN = 1e-9


@dataclass
class Codebook:
    """The entries of one part after each round, ``history[round][entry]``."""

    history: list[np.ndarray]

    def moved(self) -> np.ndarray:
        """For each earlier round and entry, how far the farthest of the other entries is from where it was then."""
        now = self.history[-1]
        moves = np.sqrt(np.array([((now - then).astype(float) ** 2).sum(axis=1) for then in self.history]))
        if len(now) == 1:
            return np.zeros_like(moves)
        second, first = np.partition(moves, -2, axis=1)[:, -2:].T[:, :, None]
        return np.where(moves == first, np.where((moves == first).sum(axis=1, keepdims=True) > 1, first, second), first)

    def assign(self, x: np.ndarray, code: np.ndarray, bound: np.ndarray, stamp: np.ndarray) -> np.ndarray:
        """Bring ``code``, ``bound`` and ``stamp`` of the vectors ``x`` up to date; returns squared distances."""
        now, latest = self.history[-1], len(self.history) - 1
        error = ((x - now[code]) ** 2).sum(axis=1)
        open_ = np.flatnonzero(np.sqrt(error) >= (bound - self.moved()[stamp, code]) * (1 - MARGIN))
        apart = sum((x[open_, i, None] - now[:, i]) ** 2 for i in range(x.shape[1]))
        code[open_] = apart.argmin(axis=1)
        error[open_] = apart[np.arange(len(open_)), code[open_]]
        apart[np.arange(len(open_)), code[open_]] = np.iinfo(np.int64).max
        bound[open_], stamp[open_] = np.sqrt(apart.min(axis=1)), latest
        return error


def _parts(batch: pa.RecordBatch, width: int, parts: int) -> np.ndarray:
    return floored(batch["embedding"], width, SCALE).reshape(batch.num_rows, parts, -1)


def _unpacked(column: pa.Array, kind: type, parts: int) -> np.ndarray:
    """A column of bytes as a matrix of one number for each part, which may be changed."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, parts).copy()


def _packed(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in values], pa.binary())


def _assigned(vectors: DataFrame, width: int, codebooks: list[Codebook]) -> DataFrame:
    """``vectors`` with ``code``, ``bound`` and ``stamp`` under the latest codebooks, and the ``error`` left."""
    parts = len(codebooks)
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            x, n = _parts(batch, width, parts), batch.num_rows
            if "code" in batch.schema.names:
                code, bound, stamp = (_unpacked(batch[c], kind, parts) for c, kind in (("code", np.uint8), ("bound", np.float64), ("stamp", np.uint8)))
            else:
                code, bound, stamp = np.zeros((n, parts), np.uint8), np.full((n, parts), -1.0), np.zeros((n, parts), np.uint8)
            error = sum(book.assign(x[:, i], code[:, i], bound[:, i], stamp[:, i]) for i, book in enumerate(shared.value))
            columns = [batch["vec_id"], batch["label"], batch["embedding"], _packed(code), _packed(bound), _packed(stamp), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "embedding", "code", "bound", "stamp", "error"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema if f.name in ("vec_id", "label", "embedding"))
    return vectors.mapInArrow(assign, f"{kept}, code binary, bound binary, stamp binary, error long")


def _averaged(assigned: DataFrame, width: int, codebooks: list[Codebook]) -> None:
    """Add a round to each codebook: entries become the floored mean of their parts, unused ones stay."""
    parts, entries, size = len(codebooks), len(codebooks[0].history[-1]), width // len(codebooks)

    def totals(batch: pa.RecordBatch) -> np.ndarray:
        x, code = _parts(batch, width, parts), _unpacked(batch["code"], np.uint8, parts)
        found = np.zeros((parts, entries, size + 1), np.int64)
        for i in range(parts):
            np.add.at(found[i], code[:, i], np.column_stack([x[:, i], np.ones(len(x), np.int64)]))
        return found

    sums = summed(assigned, parts * entries * (size + 1), "long", totals).reshape(parts, entries, size + 1)
    for book, found in zip(codebooks, sums):
        counts = found[:, -1:]
        book.history.append(np.where(counts > 0, found[:, :-1] // np.maximum(counts, 1), book.history[-1]))


def compressed_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Compress every vector to one codebook index for each of ``parts`` equal parts.

    Takes ``vec_id``, ``embedding`` and ``label``; other columns are ignored.  A vector that
    is NULL, has a component that is NULL or not finite, or has another length than most,
    is left out; repeated rows count each for itself.  Components enter as
    ``floor(256 * x)``.  Codebooks start as the parts of the first ``entries`` (at most 256)
    vectors by ``vec_id`` and are averaged ``rounds`` times; equally near entries give way
    to the first.

    Returns ``vec_id, label, code, error`` and the codebooks, an array of part, entry and
    component.  ``code`` has an index in each byte; ``error`` is the squared distance
    between the vector and what its code stands for.
    """
    taken = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    vectors, width = usable_vectors(taken)
    if width % parts:
        raise ValueError(f"{width} components can't be cut into {parts} equal parts")
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()
    if not first.num_rows:
        return vectors.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    start = _parts(first.combine_chunks().to_batches()[0], width, parts)
    codebooks = [Codebook([start[:, i]]) for i in range(parts)]
    for _ in range(rounds):
        vectors = stage(_assigned(vectors, width, codebooks), "vector-codes")
        _averaged(vectors, width, codebooks)
    return _assigned(vectors, width, codebooks).select("vec_id", "label", "code", "error"), np.array([book.history[-1] for book in codebooks])
