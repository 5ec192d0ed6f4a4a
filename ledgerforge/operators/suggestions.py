"""Directory entries that outlet codes without an agency most likely mean.

A name that is at most two edits away from a directory name leaves at least one third of
it untouched, moved by two places at most.  So the directory is indexed by the thirds of its
names, and a searched name brings the pieces of itself that could be such a third; only
names that share one are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.functions.text import space_trim, strip_controls
from ledgerforge.schema import FEED

EDITS = 2


def comparable(c: Column) -> Column:
    """Lower-case text without control characters and spaces of any kind; NULL where nothing is left."""
    return F.nullif(F.regexp_replace(F.lower(c), r"[\x00-\x20\xA0]", ""), F.lit(""))


def unmatched_outlets(ledger: DataFrame) -> DataFrame:
    """``FEED, CODE, NAME`` of ledger rows that found no agency, with their ``ROWS`` and ``GROSS``."""
    return (
        ledger.where(F.col("ZONE_COMMERCIALE").isNull())
        .groupBy(FEED, space_trim(F.col("CODE_ENTITE")).alias("CODE"), F.col("LIBELLE_ENTITE").alias("NAME"))
        .agg(F.count("*").alias("ROWS"), F.sum("MONTANT_TTC").cast("decimal(38,0)").alias("GROSS"))
    )


def _pieces(names: DataFrame, length: Column, moves: Column) -> DataFrame:
    """``name, length, part, piece``: what stands where the parts of a name of ``length`` would, moved by ``moves``."""
    parts = names.withColumn("length", F.explode(length)).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(EDITS))))
    at = lambda part: F.floor(part * F.col("length") / (EDITS + 1)).cast("int")
    placed = parts.withColumn("move", F.explode(moves)).withColumn("start", F.col("move") + at(F.col("part"))).withColumn("size", at(F.col("part") + 1) - at(F.col("part")))
    inside = placed.where((F.col("start") >= 0) & (F.col("start") + F.col("size") <= F.char_length("name")))
    return inside.select("name", "length", "part", F.substring("name", F.col("start") + 1, F.col("size")).alias("piece")).distinct()


def nearest_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """For each ``name``, the nearest ``known`` names within two edits: ``name, found, distance``, ties included.

    Both take a column ``name`` without NULL or ``''``.
    """
    own = F.char_length("name")
    searched = _pieces(names.distinct(), F.sequence(F.greatest(own - EDITS, F.lit(1)), own + EDITS), F.sequence(F.lit(-EDITS), F.lit(EDITS)))
    index = _pieces(known.distinct(), F.array(own), F.array(F.lit(0))).withColumnRenamed("name", "found")
    pairs = searched.join(index, ["length", "part", "piece"]).select("name", "found").distinct()
    close = pairs.withColumn("distance", F.levenshtein("name", "found", EDITS)).where("distance >= 0")
    nearest = F.min("distance").over(Window.partitionBy("name"))
    return close.withColumn("nearest", nearest).where("distance = nearest").select("name", "found", "distance")


def suggest_agencies(outlets: DataFrame, directory: DataFrame) -> DataFrame:
    """Add the likely directory entries to each row of ``unmatched_outlets``: one row for each, or one with NULLs.

    Entries with the same code, but for case and spaces, come first (``BASIS`` ``code``,
    ``DISTANCE`` 0); without any, those with the nearest name within two edits
    (``BASIS`` ``name``).  ``directory`` is the raw one: incomplete rows match no sale, but
    may be what a sale means.
    """
    entries = directory.select(
        strip_controls(F.col("CODE_ENTITE")).alias("AGENCY_CODE"), strip_controls(F.col("LIBELLE_ENTITE")).alias("AGENCY_NAME")
    ).distinct()
    entry = F.struct("AGENCY_CODE", "AGENCY_NAME")
    by_code = entries.groupBy(comparable(F.col("AGENCY_CODE")).alias("_code")).agg(F.collect_list(entry).alias("_same")).where("_code is not null")
    by_name = entries.groupBy(comparable(F.col("AGENCY_NAME")).alias("found")).agg(F.collect_list(entry).alias("_entries")).where("found is not null")
    # The directory has a fixed size.
    coded = outlets.withColumn("_code", comparable(F.col("CODE"))).join(F.broadcast(by_code), "_code", "left").drop("_code")
    keyed = coded.withColumn("_name", F.when(F.col("_same").isNull(), comparable(F.col("NAME"))))
    names = keyed.where("_name is not null").select(F.col("_name").alias("name"))
    near = (
        nearest_names(names, by_name.select(F.col("found").alias("name")))
        .join(F.broadcast(by_name), "found")
        .groupBy(F.col("name").alias("_name"), "distance")
        .agg(F.flatten(F.collect_list("_entries")).alias("_near"))
    )
    found = keyed.join(near, "_name", "left").withColumn("_entry", F.explode_outer(F.coalesce("_same", "_near")))
    basis = F.when(F.col("_same").isNotNull(), "code").when(F.col("_near").isNotNull(), "name")
    distance = F.when(F.col("_same").isNotNull(), 0).otherwise(F.col("distance"))
    return found.select(FEED, "CODE", "NAME", "ROWS", "GROSS", "_entry.*", basis.alias("BASIS"), distance.cast("int").alias("DISTANCE"))
