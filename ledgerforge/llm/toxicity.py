"""Toxic passages by maximum-scoring segments of word log-odds.

Words are weighted by their log-odds between toxic and other documents under a Dirichlet
prior drawn from both; a word seen too rarely takes the weight of how it begins, so
inflected and compounded forms count too.  Words that tell nothing cost a little, so a passage ends where
toxic words end.  One linear scan finds every maximal segment.  The best score that a clean
text reaches by chance follows an extreme-value law in the text's length; scores are put on
that scale, those of all significant passages are added up, and a logistic curve turns the
sum into the probability of the label.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.line_templates import kin, plain_words

#: ASCII characters between words.
BREAKS = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))
EULER_GAMMA = 0.5772156649
#: The prior's size in words, beside half a word for each in the vocabulary.
PRIOR_WORDS = 1000
#: Cost of a word that tells nothing, and the least z-score of one that tells something.
COST, MIN_Z = 0.8, 2.5
#: Bytes of a word's beginning, which is written with a star after it.
BEGINNING = 5


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words; NULL has none."""
    return (text or "").lower().encode("utf-8", "replace").translate(BREAKS).split()


def beginnings(words: list[bytes]) -> list[bytes]:
    return [word[:BEGINNING] + b"*" for word in words]


def log_odds(toxic: np.ndarray, clean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each word between two counts under a shared Dirichlet prior, and their z-scores."""
    prior = 0.5 + PRIOR_WORDS * (toxic + clean) / max(1, (toxic + clean).sum())
    a, b = toxic + prior, clean + prior
    odds = np.log(a / (a.sum() - a)) - np.log(b / (b.sum() - b))
    return odds, odds / np.sqrt(1 / a + 1 / b)


def segments(hits: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """Every maximal segment ``(start, end, score)`` of a text whose other words cost ``COST`` each.

    ``hits`` are places and weights of the words above 0.  Each word is looked at once;
    a segment on the stack is merged only when a later one adds to it.
    """
    found: list[tuple[int, int, float, float]] = []  # start, end, total before, total after
    total, read = 0.0, 0
    for at, weight in hits:
        before = total - COST * (at - read)
        total, read = before + weight, at + 1
        found.append((at, at + 1, before, total))
        while True:
            start, end, low, high = found.pop()
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j -= 1
            if j < 0 or found[j][3] >= high:
                found.append((start, end, low, high))
                break
            found[j:] = [(found[j][0], end, found[j][2], high)]
    return [(start, end, high - low) for start, end, low, high in found]


@dataclass
class Model:
    """Weights of toxic words and beginnings, the extreme-value law of clean texts, and the logistic curve."""

    weights: dict[bytes, float] = field(default_factory=dict)
    decay: float = 1.0
    log_k: float = 0.0
    curve: tuple[float, float] = (-20.0, 0.0)

    def passages(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of words, and ``(first word, end, score)`` of every maximal segment."""
        words, weight = words_of(text), self.weights.get
        return len(words), segments([(i, x) for i, w in enumerate(words) if (x := weight(w) or weight(w[:BEGINNING] + b"*"))])

    def significance(self, n_words: int, score: float) -> float:
        """The score on the extreme-value scale: above 0, chance explains less than one such passage."""
        return self.decay * score - self.log_k - np.log(max(1, n_words))

    def evidence(self, n_words: int, found: list[tuple[int, int, float]]) -> float:
        """The significant passages' scores added up, or the best one's where none is significant."""
        scores = [self.significance(n_words, score) for _, _, score in found] or [self.significance(n_words, 0.0)]
        return max(max(scores), sum(x for x in scores if x > 0))

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.curve[0] + self.curve[1] * evidence, -30, 30))))


def _decay(weights: np.ndarray, shares: np.ndarray) -> float:
    """The positive root of the mean of ``exp(decay * weight)`` being 1 in clean text."""
    low, high = 1e-3, 20.0
    rest = 1 - shares.sum()
    for _ in range(60):
        middle = (low + high) / 2
        total = (shares * np.exp(np.minimum(middle * weights, 500))).sum() + rest * np.exp(-middle * COST)
        low, high = (middle, high) if total < 1 else (low, middle)
    return low


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope by Newton steps with a slight pull towards 0."""
    design, at = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        slope = design.T @ (p - y) + 1e-2 * at
        at = at - np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2), slope)
    return float(at[0]), float(at[1])


def learn(labelled: DataFrame, max_documents: int = 20_000) -> Model:
    """Fit on columns ``text`` and ``toxic`` (0 or 1); rows with a NULL in either are left out.

    About ``max_documents`` texts are read, picked by their hash, and one of each group of
    copies is used, so that a text copied often doesn't make its words telling.  Word
    counts, and a few numbers for each text, reach the driver.  Without both labels nothing is toxic.
    """
    labelled = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("text is not null and toxic is not null")
    total = labelled.count()
    picked = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < min(1.0, max_documents / max(1, total)) * (1 << 20))

    def related(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([kin(*plain_words(text.as_py().encode()))[0][0] for text in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], ["text", "toxic", "kin"])

    # Texts of fewer than two words have no kin but equal ones.
    group = F.when(F.col("kin") == 0, F.xxhash64("text")).otherwise(F.col("kin")).alias("group")
    picked = picked.mapInArrow(related, "text string, toxic int, kin long").groupBy(group, "toxic").agg(F.min("text").alias("text")).select("text", "toxic").persist()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[Counter[bytes], Counter[bytes]] = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                words = words_of(text.as_py())
                counts[toxic > 0].update(words + beginnings(words))
            for toxic, found in enumerate(counts):
                columns = [pa.array([*found], pa.binary()), pa.array([*found.values()], pa.int64())]
                columns.insert(2 - toxic, pa.array(np.zeros(len(found), np.int64)))
                yield pa.RecordBatch.from_arrays(columns, ["word", "clean", "toxic"])

    words = picked.mapInArrow(counted, "word binary, clean long, toxic long").groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counts = words.where("clean + toxic >= 5").toPandas()
    if not len(counts) or not counts["toxic"].any() or not counts["clean"].any():
        picked.unpersist()
        return Model()
    odds, z = log_odds(counts["toxic"].to_numpy(float), counts["clean"].to_numpy(float))
    telling = (z >= MIN_Z) & (odds > 2 * COST)
    weights = {bytes(w): float(x) - COST for w, x in zip(counts["word"][telling], odds[telling])}
    shares = (counts["clean"] / counts["clean"].sum()).to_numpy()[telling]
    model = Model(weights, _decay(odds[telling] - COST, shares))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.passages(text.as_py()) for text in batch["text"]]
            best = [max((score for _, _, score in passages), default=0.0) for _, passages in found]
            kept = [[score for _, _, score in passages] for _, passages in found]
            columns = [pa.array([n for n, _ in found], pa.int64()), pa.array(best, pa.float64()), pa.array(kept, pa.list_(pa.float64())), batch["toxic"]]
            yield pa.RecordBatch.from_arrays(columns, ["n", "best", "scores", "toxic"])

    texts = picked.mapInArrow(measured, "n long, best double, scores array<double>, toxic int").toPandas()
    picked.unpersist()
    clean = texts[texts["toxic"] == 0]
    model.log_k = float((model.decay * clean["best"] - np.log(clean["n"].clip(lower=1))).mean()) - EULER_GAMMA
    evidence = np.array([model.evidence(n, [(0, 0, s) for s in scores]) for n, scores in zip(texts["n"], texts["scores"])])
    model.curve = _logistic(evidence, texts["toxic"].to_numpy(float))
    return model


def toxicity(docs: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """Score every whole text: ``doc_id, score, predicted, passages``.

    ``score`` is the probability of the toxic label, ``predicted`` 1 from ``threshold``
    on.  ``passages`` are the significant ones: first word, number of words, and score on
    the extreme-value scale.  NULL and empty texts have no passage and a score like any
    text without one.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.list_(pa.struct([("first", pa.int64()), ("n_words", pa.int64()), ("significance", pa.float64())]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            scores, passages = [], []
            for text in batch["text"]:
                n, found = fitted.passages(text.as_py())
                scores.append(fitted.probability(fitted.evidence(n, found)))
                weighed = [(start, end - start, fitted.significance(n, score)) for start, end, score in found]
                passages.append([{"first": a, "n_words": b, "significance": c} for a, b, c in weighed if c > 0])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64()), pa.array(passages, passage)], ["doc_id", "score", "passages"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = texts.mapInArrow(scored, "doc_id long, score double, passages array<struct<first: long, n_words: long, significance: double>>")
    return found.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "passages")
