"""Documents as the operators pass them on: the text beside everything else."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_and_rest(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row_key``, ``text`` as bytes, and all columns but the text in struct ``rest``.

    The struct keeps extra columns apart from an operator's own.  ``row_key`` is
    equal only for repeated rows, also where they share a ``doc_id`` or have none.  A NULL text has NULL bytes.
    """
    return docs.select(
        "doc_id",
        F.xxhash64("doc_id", "text").alias("row_key"),
        F.col("text").cast("binary").alias("text"),
        F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("rest"),
    )


def restored(df: DataFrame, docs: DataFrame, **added: Column) -> DataFrame:
    """The columns of ``docs`` in their order, with ``df``'s text, then ``added`` in place of any namesakes."""
    kept = [c for c in docs.columns if c not in added]
    return df.select(
        *[F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in kept],
        *[column.alias(name) for name, column in added.items()],
    )
