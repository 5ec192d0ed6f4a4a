"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Two fingerprints within ``radius`` bits agree in at least one of ``radius + 1`` bands, so
every link lies inside a bucket of fingerprints that begin a band alike.  Buckets are
compared whole, tile against tile, by exclusive-or and bit counts; tiles are ordered by
population count, and pairs of tiles whose counts differ by more than the radius are
skipped.  Each bucket returns a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.llm.rows import restored, text_and_rest
from ledgerforge.llm.staging import stage
from ledgerforge.operators.components import linked_components

#: Shingles whose hashes are held at once.
BLOCK = 1 << 16
#: Fingerprints along one side of a comparison.
TILE = 1024
#: Fingerprints that one group of a bucket may hold.
GROUP = 4096


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of lower-cased word shingles, repeats included; 0 without words."""
    words = (text or b"").lower().split()
    shingles = zip(*[islice(words, i, None) for i in range(shingle_words)]) if len(words) > shingle_words else [words] * bool(words)
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(42))
    ones, n = np.zeros(64, np.int64), 0
    while len(block := np.fromiter(islice(hashes, BLOCK), "<u8")):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(block)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, row_key, fingerprint)`` of every whole text; the 64 bits as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(text.as_py(), shingle_words) for text in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row_key"], pa.array(found.view(np.int64))], ["doc_id", "row_key", "fingerprint"])

    texts = text_and_rest(docs).select(F.col("doc_id").cast("long"), "row_key", "text")
    return texts.mapInArrow(hashed, "doc_id long, row_key long, fingerprint long")


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[i]`` and ``b[i]``; ``labels`` holds each element's smallest member."""
    while len(a):
        of_a, of_b = labels[a], labels[b]
        apart = of_a != of_b
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(of_a, of_b)[apart], np.minimum(of_a, of_b)[apart])
        while (labels != (next_labels := labels[labels])).any():
            labels[:] = next_labels


def close_forest(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each of the fingerprints, the index of one that stands for all it is linked with."""
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    prints, labels = prints[order], np.arange(len(prints))
    counts = np.bitwise_count(prints).astype(int)
    for i in range(0, len(prints), TILE):
        for j in range(i, len(prints), TILE):
            if counts[j] - counts[min(i + TILE, len(prints)) - 1] > radius:
                break
            near = np.bitwise_count(prints[i : i + TILE, None] ^ prints[None, j : j + TILE]) <= radius
            a, b = np.nonzero(near)
            merge(labels, a + i, b + j)
    found = np.empty_like(labels)
    found[order] = order[labels]
    return found


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(node, other)`` that connect all distinct ``fingerprint`` values within ``radius`` bits.

    A bucket of more than ``GROUP`` fingerprints is dealt into parts, and every pair of
    parts is a group of its own.
    """
    width = 64 // (radius + 1)
    bits = max(1, min(width, math.ceil(math.log2(prints.count() / GROUP + 1)) + 1))
    starts = [F.shiftrightunsigned("fingerprint", band * width).bitwiseAND((1 << bits) - 1) for band in range(radius + 1)]
    in_bands = prints.select("fingerprint", F.posexplode(F.array(*starts)).alias("band", "start"))
    sizes = in_bands.groupBy("band", "start").agg(F.ceil(F.count("*") / (GROUP // 2)).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    dealt = (
        in_bands.join(F.broadcast(sizes), ["band", "start"])  # at most 2 ** bits rows for each band
        .withColumn("own", own)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .where("own != with or parts = 1")
        .select("band", "start", F.least("own", "with").alias("a"), F.greatest("own", "with").alias("b"), "fingerprint")
    )

    def compared(group: pd.DataFrame) -> pd.DataFrame:
        values = group["fingerprint"].to_numpy()
        other = values[close_forest(values.view(np.uint64), radius)]
        return pd.DataFrame({"node": values, "other": other})[values != other]

    return dealt.groupBy("band", "start", "a", "b").applyInPandas(compared, "node long, other long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked, directly or through others.

    Returns ``doc_id, row_key, fingerprint, component_id`` for every row: a hash of id and
    text, the fingerprint as a signed long, and the smallest ``doc_id`` reachable over links of at most ``radius``
    differing bits.  Texts without words, NULL included, have fingerprint 0, which is
    linked like any other.  A component without any ``doc_id`` has a NULL id.
    """
    rows = stage(fingerprints(docs, shingle_words), "simhash")
    distinct = stage(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    linked = linked_components(links(distinct, radius))
    rooted = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")
    )
    ids = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stage(rooted.join(ids, "root").select("fingerprint", "component_id"), "simhash-components")
    return rows.join(named, "fingerprint").select("doc_id", "row_key", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest ``doc_id``.

    Rows that are repeated are kept once.  A row without a ``doc_id`` stays only where no
    row of its group has one.  All columns are returned as they are.
    """
    stays = near_duplicates(docs, shingle_words, radius).where("doc_id <=> component_id").select("row_key").distinct()
    kept = text_and_rest(docs).join(stays.hint("merge"), "row_key")
    once = Window.partitionBy("row_key").orderBy("row_key")
    first = kept.withColumn("copy", F.row_number().over(once)).where("copy = 1")
    return restored(first.withColumn("text", F.col("text").cast("string")), docs)
