"""Removal of passages that earlier documents hold already, by relative Lempel-Ziv parsing.

The reference is the whole corpus, cut into blocks.  A block is a run of windows of
``window`` words that share their anchor, the word group with the smallest hash in each
of them; equal windows have equal anchors wherever they stand, so equal text is cut alike.
The index names the first document of each block.  A document is parsed greedily from
left to right into factors, each the longest stretch of consecutive windows found in the
reference, and literals between them.  Where a factor ends inside a block, the block's
windows are looked up one by one, so factors reach exactly as far as the copied text.
The words of every factor are a duplicate span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.rows import restored, text_and_rest
from ledgerforge.llm.staging import stage

MASK = (1 << 64) - 1
#: An odd multiplier, so that it has an inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
HIGH_HALF = np.uint64(0xFFFFFFFF00000000)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all 64."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


class WordHashes:
    """Hashes of any stretch of a document's words, from sums over its prefixes."""

    def __init__(self, words: list[bytes]) -> None:
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(BASE, len(words))[:-1])])
        self.inverse = _powers(pow(BASE, -1, 1 << 64), len(words))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    span, n = 1, len(x) - width + 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[:n], x[width - span :][:n])


def blocks(words: list[bytes], window: int) -> list[np.ndarray]:
    """The blocks of a document: first window, number of windows, hash of the anchor, hash of all words."""
    n = len(words) - window + 1
    if n < 1:
        return [np.zeros(0, np.int64)] * 4
    hashes, size = WordHashes(words), window // 3
    at = np.arange(len(words) - size + 1)
    groups = hashes.of(at, at + size)
    anchors = _sliding_min(groups & HIGH_HALF | at.astype(np.uint64), window - size + 1) & ~HIGH_HALF
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    count = np.diff(np.append(first, n))
    content = hashes.of(first, first + count + window - 1)
    return [first, count, groups[anchors[first].astype(np.int64)].view(np.int64), content.view(np.int64)]


def _windows(words: list[bytes], ranges: list[dict], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows in ``ranges``."""
    starts = np.concatenate([np.arange(r["first"], r["first"] + r["count"]) for r in ranges])
    return starts, WordHashes(words).of(starts, starts + window).view(np.int64)


def factors(ranges: list[dict], window: int) -> list[tuple[int, int]]:
    """Greedy parse: from the windows found in the reference to the word ranges they copy.

    A factor goes on while the next window is found too; ``[start, end)`` in words.
    """
    found: list[list[int]] = []
    for first, count in sorted((r["first"], r["count"]) for r in ranges):
        if found and first <= found[-1][1]:
            found[-1][1] = max(found[-1][1], first + count)
        else:
            found.append([first, first + count])
    return [(first, end + window - 1) for first, end in found]


def _without(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """``text`` without the words in ``spans``, its number of words, and how many went."""
    if not spans:
        return text, len(text.split()), 0
    words = re.findall(rb"\s*\S+", text)
    keep = np.ones(len(words), bool)
    for start, end in spans:
        keep[start:end] = False
    return b"".join(compress(words, keep)), len(words), int((~keep).sum())


def _found_spans(docs: DataFrame, window: int) -> DataFrame:
    """``(doc_id, row_key, first, count)``: windows that also start in a document of smaller id."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks((text.as_py() or b"").split(), window) for text in batch["text"]]
            rows = np.repeat(np.arange(len(batch)), [len(x[0]) for x in found])
            columns = [batch["doc_id"].take(pa.array(rows)), batch["row_key"].take(pa.array(rows))]
            columns += [pa.array(np.concatenate([x[i] for x in found] or [np.zeros(0, np.int64)])) for i in range(4)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "first", "count", "anchor", "content"])

    texts = docs.where("doc_id is not null").select("doc_id", "row_key", "text")
    cut_text = stage(
        texts.mapInArrow(cut, "doc_id long, row_key long, first long, count long, anchor long, content long").select(
            "doc_id", "row_key", F.col("first").cast("int"), F.col("count").cast("int"), "anchor", "content"
        ),
        "blocks",
    )
    distinct = cut_text.groupBy("anchor", "content").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"))
    anchors = distinct.groupBy("anchor").agg((F.count("*") > 1).alias("varies"), F.min("source").alias("a"), F.max("last").alias("b"))
    shared = anchors.where("a < b").select("anchor", "varies")
    index = stage(distinct.join(shared, "anchor").where("varies or source < last").select("anchor", "content", "source", "varies"), "block-index")
    matched = stage(cut_text.join(index, ["anchor", "content"]), "matched-blocks")
    copied = matched.where("source < doc_id").select("doc_id", "row_key", "first", "count")

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_windows(text.as_py().split(), ranges.as_py(), window) for text, ranges in zip(batch["text"], batch["ranges"])]
            rows = pa.array(np.repeat(np.arange(len(batch)), [len(x[0]) for x in found]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(rows), batch["row_key"].take(rows)]
                + [pa.array(np.concatenate([x[i] for x in found] or [np.zeros(0, np.int64)])) for i in range(2)],
                ["doc_id", "row_key", "first", "hash"],
            )

    ends = matched.where("source = doc_id and varies").groupBy("doc_id", "row_key").agg(F.collect_list(F.struct("first", "count")).alias("ranges"))
    windows = stage(
        texts.join(ends, ["doc_id", "row_key"]).select("doc_id", "row_key", "text", "ranges").mapInArrow(opened, "doc_id long, row_key long, first long, hash long"),
        "windows",
    )
    sources = windows.groupBy("hash").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).where("source < last")
    partly = windows.join(stage(sources.select("hash", "source"), "window-index"), "hash").where("source < doc_id")
    return copied.unionByName(partly.select("doc_id", "row_key", F.col("first").cast("int"), F.lit(1).alias("count")))


def without_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word in a window of ``window`` words that an earlier document holds too.

    Words are runs of anything but ASCII white space; documents are ordered by ``doc_id``
    and judged on the text given, not on what is left of it.  The first document with a
    passage keeps it, repeats inside one document stay, and a document without a
    ``doc_id`` neither loses words nor counts as earlier.  Rows repeated under one
    ``doc_id`` are the same document.  Kept words keep the white space before them.

    Returns the columns of ``docs`` with the shortened text, and ``n_words`` and
    ``n_removed`` of the text given.  A NULL text stays NULL and has no words.
    """
    packed = text_and_rest(docs)
    spans = _found_spans(packed, window).groupBy("doc_id", "row_key").agg(F.collect_list(F.struct("first", "count")).alias("ranges"))
    parsed = packed.join(spans, ["doc_id", "row_key"], "left").select("text", "ranges", "rest")

    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = [_without(text.as_py() or b"", factors(ranges.as_py() or [], window)) for text, ranges in zip(batch["text"], batch["ranges"])]
            texts = pa.array([x[0] for x in cut], pa.binary(), mask=batch["text"].is_null().to_numpy(zero_copy_only=False))
            counts = [pa.array([x[i] for x in cut], pa.int64()) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays([texts, *counts, batch["rest"]], ["text", "n_words", "n_removed", "rest"])

    rest = parsed.schema["rest"].dataType.simpleString()
    done = parsed.mapInArrow(shortened, f"text binary, n_words long, n_removed long, rest {rest}")
    done = done.withColumn("text", F.col("text").cast("string"))
    return restored(done, docs, n_words=F.col("n_words"), n_removed=F.col("n_removed"))
