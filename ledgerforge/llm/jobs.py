"""Corpus jobs over a folder of tables, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.llm import (
    byte_pairs,
    exact,
    fingerprints,
    language,
    line_templates,
    packing,
    piece_merges,
    simhash,
    substrings,
    token_counts,
    toxicity,
    vector_codes,
    whitening,
)
from ledgerforge.sources.tables import read_table

#: The rank file's id for the string that ends a text.
SPECIAL = {"<|endoftext|>": 50256}


def _tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """The part of ``folds`` that a document falls into by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the texts that are equal but for white space stays, for every document."""
    return exact.exact_duplicates(read_table(spark, tables_dir, "documents"))


def multiset_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, their likeness to a half-edited text and to the next document."""
    prints = fingerprints.fingerprints_with_neighbours(read_table(spark, tables_dir, "documents"))
    return prints.select(
        "doc_id",
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents, and the group of near copies each belongs to."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and removed words of every document, and a digest of the words that stay."""
    kept = substrings.without_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines whose template recurs across unrelated documents."""
    return line_templates.without_recurring_lines(read_table(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    filters = language.learn(docs.where(_fold(5) != 0))
    held_out = F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out")
    return language.with_language(docs.select("doc_id", "text"), filters).select("doc_id", held_out, "lang_pred", "score")


def byte_pair_round_trip(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's BPE token ids, and of the text decoded from them."""
    ranks = byte_pairs.read_ranks(tokenizer or _tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = byte_pairs.with_token_ids(read_table(spark, tables_dir, "documents"), ranks)
    summed = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), "ids")
    return byte_pairs.with_text(summed, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def token_lengths(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    with open(tokenizer or _tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return token_counts.token_counts(read_table(spark, tables_dir, "documents"), file.read())


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = toxicity.learn(docs.join(labels.where(_fold(3) != 1), "doc_id"))
    held_out = F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out")
    return toxicity.toxicity(docs, model).select("doc_id", held_out, "score", "predicted", "passages")


def training_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents, encoded and packed into sequences of 1024 tokens."""
    ranks = byte_pairs.read_ranks(tokenizer or _tokenizer_file("byte_bpe_50k.tiktoken"))
    return packing.packed_documents(read_table(spark, tables_dir, "documents"), ranks, SPECIAL)


def piece_round_trip(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's sentencepiece ids, and of the text decoded from them."""
    with open(tokenizer or _tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoded = piece_merges.with_piece_ids(read_table(spark, tables_dir, "documents"), model)
    n_tokens = F.expr("octet_length(ids) div 4").alias("n_tokens")
    return piece_merges.with_text(encoded, model).select(
        "doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as 16 codebook indexes, the error left, and a digest of the codebooks."""
    codes, codebooks = vector_codes.compressed_vectors(read_table(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on its 32 main components, each scaled to variance 1."""
    return whitening.whitened_embeddings(read_table(spark, tables_dir, "embeddings"))
