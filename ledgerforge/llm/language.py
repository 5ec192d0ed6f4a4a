"""Language identification by n-gram filters that answer for all languages at once.

Every slot of one Bloom filter holds a bit for each language instead of a single bit, so
the slots of an n-gram, combined, name all languages in which it is frequent.  A text's
n-grams are looked up together, the bits are counted per language, and the hits expected
from false positives are taken off.  The language with the largest share of known n-grams wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N = 4
SLOTS = 1 << 20
HASHES = 2
#: Characters whose n-grams are held at once.
BLOCK = 1 << 18
UNKNOWN = "und"
#: ASCII characters that aren't letters all count as a space.
FOLDED = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint64)


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Hashes of the text's runs of ``N`` lower-case characters, block by block."""
    text = f" {text.lower()} "
    for start in range(0, len(text), BLOCK):
        block = text[start : start + BLOCK + N - 1].encode("utf-32-le", "surrogatepass")
        points = np.frombuffer(block, np.uint32).astype(np.uint64)
        points = np.where(points < 128, FOLDED[np.minimum(points, 127)], points)
        n, found = len(points) - N + 1, np.uint64(0)
        if n > 0:
            for i in range(N):
                found = (found + points[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
                found ^= found >> np.uint64(29)
            yield found


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams >> np.uint64(shift)) & np.uint64(SLOTS - 1) for shift in (0, 32)]


@dataclass
class Filters:
    """``bits[slot]`` has bit ``i`` set for each n-gram of ``languages[i]`` that falls there."""

    languages: list[str]
    bits: np.ndarray
    false_positives: np.ndarray

    @classmethod
    def of(cls, grams: dict[str, np.ndarray]) -> Filters:
        member = np.zeros((SLOTS, len(grams)), bool)
        for i, found in enumerate(grams.values()):
            for slots in _slots(found):
                member[slots, i] = True
        return cls([*grams], np.packbits(member, axis=1, bitorder="little"), member.mean(axis=0) ** HASHES)

    def shares(self, text: str) -> np.ndarray:
        """For each language, the share of the text's n-grams that are frequent in it."""
        hits, n = np.zeros(len(self.languages)), 0
        for grams in ngrams(text):
            first, second = _slots(grams)
            found = np.unpackbits(self.bits[first] & self.bits[second], axis=1, bitorder="little")
            hits += found.sum(axis=0, dtype=np.int64)[: len(hits)]
            n += len(grams)
        return np.clip((hits / max(n, 1) - self.false_positives) / (1 - self.false_positives), 0, 1)

    def best(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        shares = self.shares(text)
        return self.languages[int(shares.argmax())], float(shares.max())


def learn(labelled: DataFrame, max_documents: int = 4000, min_share: float = 2e-5) -> Filters:
    """Fit the filters on columns ``text`` and ``lang``.

    Of each language about ``max_documents`` texts are read, picked by their hash.  An
    n-gram is frequent when it makes up ``min_share`` of its language's n-grams, so at
    most ``1 / min_share`` n-grams of a language reach the driver.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Filters.of({})
    share = F.create_map(*[F.lit(x) for lang, size in sizes.items() for x in (lang, min(1.0, max_documents / size))])
    picked = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
                by_lang.setdefault(lang, []).extend(ngrams(text.as_py()))
            for lang, found in by_lang.items():
                grams, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(grams)), pa.array(grams.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"])

    counts = picked.mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).persist()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= F.col("total") * min_share)  # one row a language
    grams = frequent.select("lang", "gram").toPandas()
    counts.unpersist()
    return Filters.of({lang: grams["gram"][grams["lang"] == lang].to_numpy().view(np.uint64) for lang in sorted(sizes)})


def with_language(docs: DataFrame, filters: Filters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, in place of columns of these names.

    ``score`` is the share of the text's n-grams that are frequent in that language.  A
    text that is NULL or has no letter is ``und`` with score 0.  All other columns pass
    through unread.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.best(text.as_py()) for text in batch["text"]]
            added = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "lang_pred", "score"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(identified, f"{columns}{', ' * bool(columns)}lang_pred string, score double")
