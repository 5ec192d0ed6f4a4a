"""Removal of boilerplate lines by a log-template tree of fixed depth.

A line is parsed down the tree by its number of tokens, then by its leading tokens; the
last level keeps half of the remaining tokens and generalises the others, in four ways:
every second one, the others, the first half, the last half.  A fifth branch generalises
the leading tokens and keeps the rest, for lines that begin with a name.  Tokens with
digits are variable fields everywhere.  Lines that differ in a field meet in at least one
template.

A template is boilerplate when it recurs in unrelated documents, and in far more than its
words' frequencies predict: short sentences of common words recur by chance.  As chance
grows with the corpus, a footer is judged alike in a small corpus and in a large one.
Copies of one text share all their lines and must not make them boilerplate, so documents
are told apart by the smallest hashes of their word pairs, which copies and near copies
mostly share.  These are taken from different lines, and a line is judged by two that lie
outside it, so that neither its own words nor those of another shared line make documents
look like copies.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.rows import restored, text_and_rest
from ledgerforge.llm.staging import stage

LEADING = 3
#: A token with a digit; matched from its first character on, without going back.
VARIABLE = re.compile(rb"(?<!\S)[^\s\d]*+\d\S*")
FIELD = b"0"
#: Left out where words are counted.
PUNCTUATION = b".,;:!?\"()"
#: Words are counted by hash in so many places; those below the least share count as that rare.
PLACES = 1 << 20
LEAST_SHARE = 1e-5
#: Longer lines count as this long.
LONGEST = 255
#: Boilerplate recurs at least so many times as often as chance predicts.
OVER_CHANCE = 20


def branches(tokens: list[bytes]) -> list[list[bytes]]:
    """The tokens that each template of a line keeps; none for a blank line."""
    if not tokens:
        return []
    lead, rest = tokens[:LEADING], tokens[LEADING:]
    if len(rest) < 2:
        return [tokens]
    half = len(rest) // 2
    kept = [lead + part for part in (rest[::2], rest[1::2], rest[:half], rest[half:])]
    return [*kept, rest] if len(rest) > LEADING else kept


def templates(tokens: list[bytes]) -> list[int]:
    """Hashes of a line's templates; none for a blank line."""
    return [xxhash.xxh3_64_intdigest(b"%d %d %b" % (len(tokens), i, b" ".join(kept))) for i, kept in enumerate(branches(tokens))]


def plain_words(text: bytes) -> tuple[np.ndarray, list[int]]:
    """Hashes of the words without case and punctuation, and their number in every line."""
    lines = [line.split() for line in text.lower().translate(None, PUNCTUATION).split(b"\n")]
    lengths = [*map(len, lines)]
    return np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(lines)), np.uint64, sum(lengths)), lengths


def _places(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(PLACES - 1)).astype(np.int32)


class Frequencies:
    """How often words and line lengths occur, to tell how many lines are equal by chance."""

    def __init__(self) -> None:
        self.words, self.lengths = np.zeros(PLACES, np.int64), np.zeros(LONGEST + 1, np.int64)

    def count(self, places: list[np.ndarray], fields: int, lengths: list[int]) -> None:
        self.words += np.bincount(np.concatenate(places), minlength=PLACES)
        self.words[_places(plain_words(FIELD)[0])] += fields
        self.lengths += np.bincount(np.minimum(np.array(lengths, np.int64), LONGEST), minlength=LONGEST + 1)

    def rows(self) -> tuple[np.ndarray, np.ndarray]:
        """Places and counts of words that aren't rare; lengths follow after the last place, then all words."""
        total = self.words.sum()
        words = np.flatnonzero(self.words > total * LEAST_SHARE)
        return np.r_[words, PLACES : PLACES + LONGEST + 2], np.r_[self.words[words], self.lengths, total]

    @classmethod
    def of(cls, places: np.ndarray, counts: np.ndarray) -> Frequencies:
        """From the sums of ``rows``."""
        found, every = cls(), np.zeros(PLACES + LONGEST + 2, np.int64)
        every[places] = counts
        found.words, found.lengths = every[:PLACES] / max(1, every[-1]), every[PLACES:-1]
        return found

    def expected(self, line: bytes, template: int) -> float:
        """The number of lines that have ``template``, one of those of ``line``, if words are drawn at random."""
        tokens = VARIABLE.sub(FIELD, line).split()
        kept = branches(tokens)[templates(tokens).index(template)]
        shares = self.words[_places(plain_words(b" ".join(kept))[0])]
        alone = LEAST_SHARE ** (len(kept) - len(shares))  # tokens of punctuation only
        return float(self.lengths[min(len(tokens), LONGEST)]) * math.prod(np.maximum(shares, LEAST_SHARE).tolist()) * alone


def kin(words: np.ndarray, lengths: list[int]) -> tuple[list[int], dict[int, list[int]]]:
    """The two smallest hashes of pairs of neighbouring words, mostly equal for near copies.

    They come from different lines.  For each line that holds one of them, the second
    result has the two smallest hashes outside it.  Where there are too few, 0 stands in.
    """
    pairs = (words[:-1] * np.uint64(3) + words[1:]) * np.uint64(0x9E3779B97F4A7C15)
    line, found = np.repeat(np.arange(len(lengths)), lengths)[:-1], []
    while len(pairs) and len(found) < 3:
        smallest = pairs.min()
        holds = np.zeros(len(lengths), bool)
        holds[line[pairs == smallest]] = True
        found.append((int(smallest), np.flatnonzero(holds).tolist()))
        outside = ~holds[line]
        pairs, line = pairs[outside], line[outside]
    hashes = [*[x[0] for x in found], 0, 0, 0]
    return hashes[:2], {at: [*hashes[:i], *hashes[i + 1 :]][:2] for i, (_, lines) in enumerate(found) for at in lines}


def _signed(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def parsed_lines(texts: DataFrame) -> DataFrame:
    """``(row_key, line, template, kin, kin2, first, place, n)``: the templates of every line.

    ``first`` marks a template's first line in its document.  A row without a template
    stands for a document with words, and rows with a ``place`` hold counts of ``Frequencies``.
    """
    schema = pa.schema([("row_key", pa.int64()), ("line", pa.int32()), ("template", pa.int64()), ("kin", pa.int64()), ("kin2", pa.int64()), ("first", pa.bool_()), ("place", pa.int32()), ("n", pa.int64())])

    def table(size: int, **columns: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(size, f.type)) for f in schema], schema=schema)

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = Frequencies()
        for batch in batches:
            rows, numbers, found, first, kins, smallest, lengths, places, fields = [], [], [], [], [], [], [], [], 0
            for row, text in enumerate(batch["text"]):
                text = text.as_py() or b""
                general, n = VARIABLE.subn(FIELD, text)
                fields, seen = fields + n, set()
                words, own_lengths = plain_words(text)
                places.append(_places(words))
                usual, outside = kin(words, own_lengths)
                smallest.append(usual[0])
                for number, line in enumerate(general.split(b"\n")):
                    tokens = line.split()
                    if tokens:
                        own = templates(tokens)
                        lengths.append(len(tokens))
                        kins += [outside.get(number, usual)] * len(own)
                        rows += [row] * len(own)
                        numbers += [number] * len(own)
                        found += own
                        first += [template not in seen for template in own]
                        seen.update(own)
            if rows:
                frequencies.count(places, fields, lengths)
                at, documents = pa.array(rows, pa.int64()), pa.array(sorted({*rows}), pa.int64())
                yield table(len(at), row_key=batch["row_key"].take(at), line=pa.array(numbers, pa.int32()), template=_signed(found), kin=_signed([x[0] for x in kins]), kin2=_signed([x[1] for x in kins]), first=pa.array(first, pa.bool_()))
                yield table(len(documents), row_key=batch["row_key"].take(documents), kin=_signed(smallest).take(documents))
        places, counts = frequencies.rows()
        yield table(len(places), place=pa.array(places, pa.int32()), n=pa.array(counts, pa.int64()))

    return texts.select("row_key", "text").mapInArrow(parsed, "row_key long, line int, template long, kin long, kin2 long, first boolean, place int, n long")


def recurring_templates(lines: DataFrame, texts: DataFrame, min_documents: int, min_share: float) -> DataFrame:
    """``(template)`` of boilerplate among ``parsed_lines`` of ``texts``; for the limits see below."""
    firsts = lines.where("first")
    common = firsts.groupBy("template").count().where(F.col("count") >= min_documents).select("template")
    counted = (
        firsts.join(common, "template")
        .groupBy("template")
        .agg(F.greatest(F.count_distinct("kin"), F.count_distinct("kin2")).alias("unrelated"), F.count("*").alias("documents"), F.min(F.struct("row_key", "line")).alias("example"))
        .where((F.col("unrelated") >= min_documents) & (F.col("unrelated") >= min_share * F.col("documents")))
        .select("template", "unrelated", "example.*")
    )
    sums = lines.where("place is not null").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    frequencies = lines.sparkSession.sparkContext.broadcast(Frequencies.of(sums["place"].to_numpy(np.int64), sums["n"].to_numpy(np.int64)))

    def over_chance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expected = [frequencies.value.expected(r["text"], r["template"] % (1 << 64)) for r in batch.to_pylist()]
            far = [n >= OVER_CHANCE * x for n, x in zip(batch["unrelated"].to_pylist(), expected)]
            yield batch.select(["template"]).filter(pa.array(far, pa.bool_()))

    line = F.get(F.split(F.col("text").cast("string"), "\n"), F.col("line")).cast("binary").alias("text")
    examples = texts.select("row_key", "text").join(counted, "row_key").select("template", "unrelated", line)
    return examples.mapInArrow(over_chance, "template long").distinct()


def without_recurring_lines(docs: DataFrame, min_documents: int = 5, min_share: float = 0.3) -> DataFrame:
    """Drop the lines whose template recurs across unrelated documents.

    It has to be in ``min_documents`` of them at least, and in far more than chance
    predicts.  ``min_share`` is the least share
    that unrelated documents have among all with the template; below it, the line belongs
    to a text that was copied.  Returns the columns of ``docs`` with the remaining lines,
    and ``n_lines`` and ``n_dropped``.  Blank lines stay.  A text may end up empty; a NULL
    text stays NULL and has no lines.  Repeated rows are treated alike.
    """
    packed = text_and_rest(docs)
    lines = stage(parsed_lines(packed), "lines")
    recurring = stage(recurring_templates(lines, packed, min_documents, min_share), "line-templates")
    dropped = lines.join(recurring, "template").groupBy("row_key").agg(F.collect_set("line").alias("dropped"))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, drop in zip(batch["text"].to_pylist(), batch["dropped"].to_pylist()):
                lines, drop = (text or b"").split(b"\n"), set(drop or ())
                texts.append(b"\n".join(line for i, line in enumerate(lines) if i not in drop) if drop else text)
                counts.append((0 if text is None else len(lines), len(drop)))
            numbers = [pa.array([x[i] for x in counts], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()), *numbers, batch["rest"]], ["text", "n_lines", "n_dropped", "rest"])

    joined = packed.join(dropped, "row_key", "left").select("text", "dropped", "rest")
    rest = joined.schema["rest"].dataType.simpleString()
    done = joined.mapInArrow(kept, f"text binary, n_lines long, n_dropped long, rest {rest}")
    done = done.withColumn("text", F.col("text").cast("string"))
    return restored(done, docs, n_lines=F.col("n_lines"), n_dropped=F.col("n_dropped"))
