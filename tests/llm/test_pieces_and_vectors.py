"""Sentencepiece encoding against the library; vector codes and whitening against plain arithmetic.

All texts and vectors are made up for the tests.
"""

import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from ledgerforge.llm import jobs, piece_merges, vector_codes, whitening

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_tokenizers = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no tokenizers")
PARTS = ["a", "e", "th", "in", " ", "  ", "é", "日本", "==", "\n", "23", "\U0001f600", "▁", "the", "\t", "\0", "<s>", " \n", "m²."]
SCHEMA = "vec_id long, label int, code string, embedding array<float>"


@pytest.fixture(scope="module")
def model():
    with open(MODEL, "rb") as file:
        return file.read()


@needs_tokenizers
def test_merges_alone_find_the_librarys_ids(model):
    encoder, library, rng = piece_merges.Encoder(model), SentencePieceProcessor(model_proto=model), random.Random(1)
    for _ in range(300):
        text = "".join(rng.choices(PARTS, k=12))
        words = piece_merges.WORD.findall("▁" + text.replace(" ", "▁"))
        ids, of_word = encoder.with_bytes(*encoder.merged(words))
        assert ids.tolist() == library.encode(text)
        for i, word in enumerate(words):
            long = encoder.merged_long(word)
            assert encoder.with_bytes(long, np.zeros(len(long), int))[0].tolist() == ids[of_word == i].tolist()


@needs_tokenizers
def test_round_trip_matches_the_library(spark, model, tmp_path):
    rng, library = random.Random(2), SentencePieceProcessor(model_proto=model)
    texts = ["".join(rng.choices(PARTS, k=30)) for _ in range(50)] + [None, "", " ", "\n", "x" * 100_000, " " * 50_000, "word " * 50_000]
    rows = [(i, text, i, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, ids int, n_tokens string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.piece_round_trip(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        ids = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert piece_merges.with_piece_ids(docs.limit(0), model).count() == 0


def odd_vectors(n, width, seed=0):
    """Clustered vectors with ties and repeated rows, then rows that no model can use."""
    rng = np.random.default_rng(seed)
    values = np.round(rng.normal(size=(n, width)) + 3 * rng.integers(0, 3, (n, 1)), 1).astype(np.float32)
    good = [(i, None if i % 7 == 0 else i % 3, "x", v.tolist()) for i, v in enumerate(values)]
    good += [good[5], (n, 1, "x", good[6][3])]
    bad = [None, [None] * width, [float("nan")] * width, [float("-inf")] * width, [], [1.0]]
    return good, [(1000 + i, 1, "x", v) for i, v in enumerate(bad)]


def test_vector_codes_match_full_comparisons(spark, tmp_path):
    good, bad = odd_vectors(400, 32)
    random.Random(3).shuffle(good)
    spark.createDataFrame(good + bad, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    good.sort(key=lambda r: r[0])
    x = np.floor(256 * np.array([r[3] for r in good], np.float32).astype(float)).astype(np.int64).reshape(len(good), 16, 2)
    books = x[:64].transpose(1, 0, 2).copy()
    for turn in range(3):
        apart = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes, errors = apart.argmin(axis=2), apart.min(axis=2).sum(axis=1)
        for part in range(16 * (turn < 2)):
            for entry in {*codes[:, part].tolist()}:
                books[part, entry] = x[codes[:, part] == entry, part].sum(axis=0) // (codes[:, part] == entry).sum()
    by_label = {label: sum(int(e) for e, r in zip(errors, good) if r[1] == label) for label in (None, 0, 1, 2)}
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1))).encode()).hexdigest()
    expected = [(r[0], bytes(c.tolist()).hex(), int(e), by_label[r[1]], digest) for r, c, e in zip(good, codes, errors)]
    assert sorted(map(tuple, jobs.embedding_codes(spark, str(tmp_path)).collect())) == sorted(expected)


def test_vector_codes_of_few_or_no_vectors(spark):
    good, bad = odd_vectors(8, 16)
    codes, books = vector_codes.compressed_vectors(spark.createDataFrame(good[:3], SCHEMA))
    assert {r.error for r in codes.collect()} == {0} and books.shape == (16, 3, 1)
    assert vector_codes.compressed_vectors(spark.createDataFrame(bad[:5], SCHEMA))[0].count() == 0
    single, _ = vector_codes.compressed_vectors(spark.createDataFrame(good[:1] * 3, SCHEMA))
    assert [r.error for r in single.collect()] == [0] * 3


def test_bounds_spare_comparisons_and_keep_the_nearest_entry():
    rng = np.random.default_rng(4)
    x = rng.integers(-500, 500, (3000, 4))
    book = vector_codes.Codebook([x[:20]])
    code, bound, stamp = np.zeros(3000, np.uint8), np.full(3000, -1.0), np.zeros(3000, np.uint8)
    for turn in range(1, 6):
        error = book.assign(x, code, bound, stamp)
        apart = ((x[:, None] - book.history[-1][None]) ** 2).sum(axis=2)
        assert (apart.argmin(axis=1) == code).all() and (apart.min(axis=1) == error).all()
        assert turn == 1 or (stamp < turn - 1).any()
        book.history.append(book.history[-1] + rng.integers(-3, 4, (20, 4)))


def test_whitened_vectors_match_the_eigenvectors_of_their_covariance(spark):
    good, bad = odd_vectors(300, 6)
    good = [(*r[:3], [*r[3][:5], 2 * r[3][0]]) for r in good]  # one component depends on another
    found = whitening.whitened_embeddings(spark.createDataFrame(good + bad[:5], SCHEMA)).collect()
    x = np.floor(64 * np.array([r[3] for r in good], np.float32).astype(float)).astype(np.int64) + 1_000_000
    apart = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(apart.T @ apart / len(x))
    values, vectors = values[::-1], vectors[:, ::-1]
    deviation = {r[0]: int(d) for r, d in zip(good, ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1))}
    rank = max(r.component for r in found)
    assert rank in (5, 6) and len(found) == len(good) * rank
    for k in range(1, 6):
        own = {r.vec_id: r for r in found if r.component == k}
        expected = apart @ vectors[:, k - 1] / np.sqrt(values[k - 1])
        actual = np.array([own[r[0]].whitened for r in good])
        assert min(abs(actual - expected).max(), abs(actual + expected).max()) < 1e-8
        assert all(r.n == len(x) and r.deviation == deviation[r.vec_id] and r.identity_error < 1e-6 for r in own.values())
        assert own[0].explained == pytest.approx(values[k - 1] / values.sum(), rel=1e-9)


def test_whitening_without_two_different_vectors_has_no_rows(spark):
    good, bad = odd_vectors(8, 4)
    assert whitening.whitened_embeddings(spark.createDataFrame(good[:1] * 4, SCHEMA)).count() == 0
    assert whitening.whitened_embeddings(spark.createDataFrame(bad[:5], SCHEMA)).count() == 0


def test_factors_rebuild_a_covariance_of_any_rank():
    rng = np.random.default_rng(5)
    for width, rank in ((1, 1), (7, 7), (9, 4), (40, 40)):
        x = rng.normal(size=(200, rank)) @ rng.normal(size=(rank, width)) * np.logspace(0, -4, width)
        covariance = x.T @ x
        factor = whitening.pivoted_cholesky(covariance)
        columns = whitening.orthogonal_columns(factor)
        assert factor.shape == (width, rank) and np.allclose(columns @ columns.T, covariance)
        squares = columns.T @ columns
        sizes = np.sqrt(squares.diagonal())
        assert np.abs(squares / np.outer(sizes, sizes) - np.eye(rank)).max() < 1e-12 and (np.diff(sizes) <= 0).all()
