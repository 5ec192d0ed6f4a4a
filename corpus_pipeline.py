"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps, with
the columns of ``docs``; the last returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.llm import jobs, language, line_templates, packing, simhash, substrings
from ledgerforge.llm.byte_pairs import read_ranks
from ledgerforge.llm.staging import stage
from ledgerforge.sources.tables import read_table

#: Texts in a script that was never learned score about 0, and up to 0.1 with some numbers
#: among the words, as all languages share runs of blanks; clean texts score above 0.5.
CHANCE_SCORE = 0.2


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a known language.

    These are NULL texts, texts without a letter, and texts that resemble no language of
    column ``lang``.  Where no document names its language there is nothing to compare
    with, and every text with a letter stays.
    """
    filters = language.learn(docs)
    if not filters.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = language.with_language(docs, filters)
    return known.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") > CHANCE_SCORE)).select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines whose template recurs across unrelated documents."""
    return line_templates.without_recurring_lines(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds."""
    return substrings.without_repeated_passages(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the remaining texts and pack them into sequences of 1024 tokens."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packing.packed_documents(docs, ranks, jobs.SPECIAL)


STAGES = [
    ("language", identify_language),
    ("lines", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to table ``documents``, each on what the one before it wrote."""
    docs = read_table(spark, tables_dir, "documents")
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, tables_dir)
