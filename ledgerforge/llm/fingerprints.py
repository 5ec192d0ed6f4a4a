"""Homomorphic multiset fingerprints of documents, in DataFrame functions only.

A text is taken as a multiset of paragraphs: lines, and long lines sentence by
sentence.  Each paragraph is hashed to a vector of 128 zeros and ones, and a fingerprint
is the sum of these vectors, each lane modulo 2^32, with the number of paragraphs
in front.  Sums commute, so the order of paragraphs doesn't matter, and
adding or subtracting a paragraph's vector updates a fingerprint without its text.

Lanes with half the count taken off are sums of random signs, whose inner products
estimate how many paragraphs two texts share; their cosine is the likeness.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ends of paragraphs: line ends, and sentence ends before white space.
PARAGRAPH_END = r"\n+|(?<=[.!?])\s+"
HASHES = 2
#: Two 32-bit lanes in a word of 64 bits; 32 words take in all bits of a hash.
LANE = 32
LANE_BITS = 0x0000000100000001
LANE_MASK = 0xFFFFFFFF
WORDS = 32


def paragraphs(text: Column) -> Column:
    """The paragraphs of ``text`` that aren't empty; none for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: p != "")


def _lane_sums(hashes: Column, bit: int) -> Column:
    """Sums of bits ``bit`` and ``bit + 32`` of all hashes, 32 bits each.

    An array has fewer than 2^31 elements, so no lane can carry or reach the sign bit.
    """
    lanes = lambda x: F.shiftrightunsigned(x, bit).bitwiseAND(LANE_BITS)
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, x: total + lanes(x))


def _vector_sum(hashes: list[Column]) -> Column:
    words = [_lane_sums(h, bit) for h in hashes for bit in range(WORDS)]
    return F.array(F.size(hashes[0]).cast("long"), *words)


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, the fingerprint of column ``text`` as an array of longs."""
    hashed = df.withColumn("_paragraphs", paragraphs(F.col(text)))
    seeded = lambda seed: F.transform("_paragraphs", lambda p: F.xxhash64(F.lit(seed), p))
    for i in range(HASHES):
        hashed = hashed.withColumn(f"_hash{i}", seeded(i))
    names = [f"_hash{i}" for i in range(HASHES)]
    return hashed.withColumn(name, _vector_sum([F.col(c) for c in names])).drop("_paragraphs", *names)


def _by_lane(a: Column, b: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine the counts, and each lane by itself, so that nothing carries into the next lane."""
    low = lambda x: x.bitwiseAND(LANE_MASK)
    high = lambda x: F.shiftrightunsigned(x, LANE)
    lanes = lambda x, y: F.shiftleft(combine(high(x), high(y)), LANE).bitwiseOR(low(combine(low(x), low(y))))
    words = [F.slice(x, 2, HASHES * WORDS) for x in (a, b)]
    return F.concat(F.array(combine(F.get(a, F.lit(0)), F.get(b, F.lit(0)))), F.zip_with(*words, lanes))


def add(a: Column, b: Column) -> Column:
    """The fingerprint of both texts' paragraphs together."""
    return _by_lane(a, b, lambda x, y: x + y)


def subtract(a: Column, b: Column) -> Column:
    """The fingerprint of ``a``'s text after deleting the paragraphs of ``b``'s."""
    return _by_lane(a, b, lambda x, y: x - y)


def as_text(fingerprint: Column) -> Column:
    """Lowercase hexadecimal form."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda w: F.lpad(F.hex(w), 16, "0")), ""))


def signs(fingerprint: Column) -> Column:
    """The lanes as sums of signs: twice the lane less the number of paragraphs."""
    lanes = F.flatten(
        F.transform(
            F.slice(fingerprint, 2, HASHES * WORDS),
            lambda w: F.array(*[F.shiftrightunsigned(w, s).bitwiseAND(LANE_MASK) for s in (0, LANE)]),
        )
    )
    return F.transform(lanes, lambda lane: (lane * 2 - F.get(fingerprint, F.lit(0))).cast("double"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def likeness(a: Column, b: Column, a_signs: Column, b_signs: Column) -> Column:
    """0 to 1: 1 for equal fingerprints, about 0 for texts that share no paragraph."""
    size = F.sqrt(_dot(a_signs, a_signs) * _dot(b_signs, b_signs))
    cosine = F.when(size > 0, _dot(a_signs, b_signs) / size).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def _last_at_or_below(value: Column, firsts: list[int]) -> Column:
    """Index of the last of the ascending ``firsts`` that is not above ``value``, by binary search."""
    table = F.array(*[F.lit(x).cast("long") for x in firsts])
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(max(1, math.ceil(math.log2(len(firsts) + 1)))))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(table, at + step) <= value, at + step).otherwise(at))


def _block_firsts(docs: DataFrame, blocks: int) -> list[int]:
    """The smallest ``doc_id`` of each of about ``blocks`` equally full ranges."""
    cuts = docs.agg(F.percentile_approx("doc_id", [i / blocks for i in range(blocks)], 100 * blocks)).first()[0]
    if not cuts:
        return [0]
    ranges = docs.where("doc_id is not null").groupBy(_last_at_or_below(F.col("doc_id"), sorted({*cuts})))
    return sorted(r["first"] for r in ranges.agg(F.min("doc_id").alias("first")).collect())


def beside_next(docs: DataFrame, columns: list[str], blocks: int | None = None) -> DataFrame:
    """Add ``next_<column>``: values of the document that follows by ascending ``doc_id``.

    After the last document comes the first.  Documents are dealt into ranges of
    ``doc_id``, and the first document of a range also visits the range before, so
    texts are shuffled once and no task sees more than its range.  There are four ranges
    for each shuffle partition unless ``blocks`` says otherwise; their first ids pass
    through the driver.  Rows without a ``doc_id`` come before all others.
    """
    if blocks is None:
        blocks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    firsts = _block_firsts(docs, blocks)
    block, before = F.col("_block"), F.pmod(F.col("_block") - 1, F.lit(len(firsts)))
    is_first = F.get(F.array(*[F.lit(x).cast("long") for x in firsts]), block) == F.col("doc_id")
    place = lambda at, visits: F.struct(at.alias("at"), F.lit(visits).alias("visits"))
    dealt = (
        docs.withColumn("_block", _last_at_or_below(F.col("doc_id"), firsts))
        .withColumn("_place", F.explode(F.when(is_first, F.array(place(block, False), place(before, True))).otherwise(F.array(place(block, False)))))
        .select("*", "_place.*")
    )
    order = Window.partitionBy("at").orderBy("visits", "doc_id", *columns)
    following = dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return following.where("not visits").drop("_block", "_place", "at", "visits")


def fingerprints_with_neighbours(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """Fingerprint every text, and compare it with the next document and a half-replaced text.

    The edited text has the last half of its code points (rounded down) replaced by as
    many from the start of the next document, or all it has.  Returns ``doc_id, n_chars,
    edited_text, fingerprint, edited_fingerprint, near_edited, near_next``.  A NULL text
    is empty; the empty text's fingerprint is zero.  Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = beside_next(with_fingerprint(texts, "text", "print"), ["text", "print"], blocks)
    half = F.expr("n_chars div 2").cast("int")
    edited = pairs.withColumn("n_chars", F.char_length("text").cast("long")).withColumn(
        "edited_text",
        F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.substring("next_text", F.lit(1), half)),
    )
    edited = with_fingerprint(edited.drop("text", "next_text"), "edited_text", "edited_print")
    for name in ("print", "edited_print", "next_print"):
        edited = edited.withColumn(f"{name}_signs", signs(F.col(name)))
    near = lambda other: likeness(F.col("print"), F.col(other), F.col("print_signs"), F.col(f"{other}_signs"))
    return edited.select(
        "doc_id",
        "n_chars",
        "edited_text",
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        near("edited_print").alias("near_edited"),
        near("next_print").alias("near_next"),
    )
