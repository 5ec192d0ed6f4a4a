"""Exact document deduplication behind a two-pass Bloom filter, in DataFrame functions only.

Pass one counts how many rows hit each slot of a Bloom filter; the slots hit at least
twice form a second filter of fixed size, which is broadcast.  Pass two tests every
row against it: a text that occurs once almost never finds all its slots hit twice and
passes straight through.  Only the others are shuffled, grouped and decided.  A filter
that is small for its table lets more rows through to the grouping; results never change.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.staging import stage

WHITE_SPACE = " \t\n\x0b\f\r"
#: Bits in one row of the filter: what ``bitmap_construct_agg`` makes.
BLOCK = 8 * 4096


def without_white_space(text: Column) -> Column:
    """``text`` without ASCII white space; NULL becomes ``''``."""
    return reduce(lambda c, space: F.replace(c, F.lit(space), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def _slots(digest: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(i), digest), F.lit(bits)) for i in range(2)]


def repeated_slots(digests: DataFrame, bits: int) -> DataFrame:
    """The Bloom filter of slots hit at least twice: ``(block, bitmap)``, ``bits / 8`` bytes at most."""
    hits = digests.select(F.explode(F.array(*_slots(F.col("text_sha256"), bits))).alias("slot"))
    return (
        hits.groupBy("slot")
        .count()
        .where("count > 1")
        .groupBy(F.expr(f"slot div {BLOCK}").alias("block"))
        .agg(F.bitmap_construct_agg(F.col("slot") % BLOCK).alias("bitmap"))
    )


def _is_set(bitmap: Column, slot: Column) -> Column:
    position = slot % BLOCK
    byte = F.conv(F.hex(F.substring(bitmap, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.expr("1") == F.getbit(byte, (position % 8).cast("int")), F.lit(False))


def exact_duplicates(docs: DataFrame, filter_bits: int = 1 << 26) -> DataFrame:
    """Decide for every document which of the equal texts stays.

    Texts are equal when they are identical without ASCII white space; NULL counts as
    ``''``.  Of equal texts the row with the most code points stays, then the smallest
    ``doc_id``.  Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per
    input row.  Rows repeated under one ``doc_id`` share its decision.  A row without a
    ``doc_id`` stays only if its text is the longest and no row as long has one;
    ``keep_id`` is then NULL.  Other columns are ignored.  ``filter_bits`` / 8 bytes are
    broadcast.
    """
    rows = stage(
        docs.select(
            "doc_id",
            F.sha2(without_white_space(F.col("text")), 256).alias("text_sha256"),
            F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"),
        ),
        "exact-digests",
    )
    seen_twice = stage(repeated_slots(rows, filter_bits), "exact-filter")
    tested = rows
    for i, slot in enumerate(_slots(F.col("text_sha256"), filter_bits)):
        block = F.broadcast(seen_twice.select(F.col("block").alias(f"block{i}"), F.col("bitmap").alias(f"bitmap{i}")))
        tested = tested.join(block, F.floor(slot / BLOCK) == F.col(f"block{i}"), "left")
        tested = tested.withColumn(f"hit{i}", _is_set(F.col(f"bitmap{i}"), slot)).drop(f"block{i}", f"bitmap{i}")
    repeated = F.col("hit0") & F.col("hit1")
    possible = tested.where(repeated).select(rows.columns)
    by_length = possible.groupBy("text_sha256", "n_chars").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    groups = stage(
        by_length.groupBy("text_sha256").agg(F.max_by("first", "n_chars").alias("keep_id"), F.sum("n").alias("group_size")),
        "exact-groups",
    )
    decided = possible.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
    single = tested.where(~repeated).select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
    )
    return decided.unionByName(single)
