"""Packing of documents into training sequences by best fit with certified bin counts.

Documents are dealt into groups, and each group is packed by best-fit decreasing.  Dual
feasible functions give a number of sequences below which no packing of the group can go.
A group that reaches it keeps its sequences but a last one that is half empty; a group
with a gap gives up all that aren't full.  The documents given up are dealt anew and
packed again.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.byte_pairs import SPLIT, split
from ledgerforge.llm.staging import stage

#: Pieces in a group, on average.
GROUP = 50_000
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: White space in a row that the library's own splitter can't go through.
LONG_RUN = 100_000


def encoded(encoding: tiktoken.Encoding, text: str, special: dict[str, int]) -> list[int]:
    """The ids of a text; strings of ``special`` inside it become theirs."""
    if len(text) >= LONG_RUN and re.search(rf"\s{{{LONG_RUN}}}", text):
        parts = re.split(f"({'|'.join(map(re.escape, special))})", text) if special else [text]
        single = lambda part: [i for piece in split(part) for i in encoding._encode_single_piece(piece)]
        return [i for part in parts for i in ([special[part]] if part in special else single(part))]
    return encoding.encode(text, allowed_special="all") if any(s in text for s in special) else encoding.encode_ordinary(text)


def pieces(docs: DataFrame, ranks: dict[bytes, int], special: dict[str, int], end_id: int, capacity: int) -> DataFrame:
    """Encode every whole text, add ``end_id``, and cut what is longer than ``capacity``.

    Strings of ``special`` inside a text become their ids.  All pieces of a cut document
    but the first are full.  Returns ``doc_id, piece, start, length, ids_crc32``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens=special)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                data = np.array([*encoded(encoding, text.as_py() or "", special), end_id], "<u4")
                ends = range((len(data) - 1) % capacity + 1, len(data) + 1, capacity)
                for i, end in enumerate(ends):
                    start = ends[i - 1] if i else 0
                    rows.append((doc_id, i, start, end - start, zlib.crc32(data[start:end])))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()])]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE)


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of pieces of these lengths can undercut.

    Two families of dual feasible functions: one counts pieces that are too long to
    share with any of at least a given length, one rounds lengths to parts of the capacity.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    best = -(-int(counts @ sizes) // capacity)
    long_or_more, total_up_to = np.cumsum(counts[::-1])[::-1], np.cumsum(counts * sizes)
    for least in range(1, capacity // 2 + 1):
        alone = int(long_or_more[capacity - least + 1])
        best = max(best, alone - (-int(total_up_to[capacity - least] - total_up_to[least - 1]) // capacity))
    for k in range(1, 21):
        parts = (k + 1) * sizes
        rounded = np.where(parts % capacity == 0, k * sizes, parts // capacity * capacity)
        best = max(best, -(-int(counts @ rounded) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's sequence and offset, and how full each sequence is."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, filled = 0, []  # bit r of rooms: a sequence has room for r more
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            at, room = len(filled), capacity
            filled.append(0)
        sequence[i], offset[i] = at, filled[at]
        filled[at] += length
        by_room[room - length].append(at)
        rooms |= 1 << (room - length)
    return sequence, offset, np.array(filled, np.int64)


def _packer(capacity: int, turn: int, keep_all: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs one group; ``kept`` is false for the pieces it gives up."""

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        sequence, offset, filled = best_fit(lengths, capacity)
        certified = len(filled) == least_sequences(lengths, capacity)
        given_up = filled <= capacity // 2 if certified else filled < capacity
        ids = (turn << 56) + (int(group["group"].iloc[0]) << 24) + sequence
        return group.drop(columns="group").assign(sequence_id=ids, offset=offset, kept=keep_all | ~given_up[sequence])

    return fit


def pack(cut: DataFrame, capacity: int, rounds: int = 4) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Sequences are gapless from offset 0.  Documents are exchanged in at most ``rounds``
    rounds, until one group holds all that are left.
    """
    full = cut.where(F.col("length") == capacity)
    packed = full.withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cut.schema)
    left = cut.where(F.col("length") < capacity)
    for turn in range(rounds):
        groups = max(1, round(left.count() / GROUP))
        last = groups == 1 or turn == rounds - 1
        dealt = left.withColumn("group", F.pmod(F.xxhash64(F.lit(turn), *cut.columns), F.lit(groups)))
        fitted = dealt.groupBy("group").applyInPandas(
            _packer(capacity, turn, last), f"{schema}, sequence_id long, offset long, kept boolean"
        )
        fitted = stage(fitted, "packed")
        packed = packed.unionByName(fitted.where("kept").drop("kept"))
        if last:
            break
        left = fitted.where("not kept").select(cut.columns)
    return packed


def packed_documents(docs: DataFrame, ranks: dict[bytes, int], special: dict[str, int], end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    Returns one row for each piece of a document: ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset``.  A NULL text is empty and takes the room of
    ``end_id``; repeated rows are packed each for itself.  Other columns are ignored.
    """
    return pack(stage(pieces(docs, ranks, special, end_id, capacity), "pieces"), capacity)
