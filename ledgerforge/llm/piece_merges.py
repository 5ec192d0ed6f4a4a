"""SentencePiece encoding and decoding under merge-type vocabularies.

A word starts as single characters.  All neighbours that together form a piece wait in an
agenda, ordered by that piece's score and then from left to right.  The first pair is merged, its new
neighbours join the agenda, and so on until none is left.  Pieces hold spaces only at
their beginning, so words are encoded by themselves, each once for many texts, and the
words that are new in an Arrow batch take their turns together.

The sentencepiece library encodes the same new words in one call.  Where it finds other
ids than the merges, its ids are taken.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerforge.llm.byte_pairs import LETTER

#: Stands for a space inside pieces.
SPACE = "▁"
#: Letters, a digit or other marks, each with the spaces before them; spaces at a line's end; a line end.
WORD = re.compile(f"{SPACE}*(?:[{LETTER}]+|[^{LETTER}{SPACE}0-9\n]+|[0-9])|{SPACE}+|\n")
#: Tells whether a model changes spaces, cases or forms of letters.
PROBE = " a  Ｂ ﬁ "
#: Words held at most, and the characters of the longest one that is held.
WORDS, LONGEST = 700_000, 64
#: Texts converted at once.
ROWS = 256
#: Room for every character beside the pieces, in bits.
SYMBOL = 21


class Encoder:
    """Encodes texts under a model that has a piece for every byte and takes texts as they are, with a space before them."""

    def __init__(self, model: bytes) -> None:
        self.library = library = SentencePieceProcessor(model_proto=model)
        self.size = library.get_piece_size()
        special = lambda i: library.is_control(i) or library.is_unknown(i) or library.is_byte(i)
        self.pieces = {library.id_to_piece(i): i for i in range(self.size) if not special(i)}
        self.bytes = np.array([i for i in range(self.size) if library.is_byte(i)], np.int64)
        if len(self.bytes) != 256 or library.normalize(PROBE) != SPACE + PROBE.replace(" ", SPACE):
            raise ValueError("the model changes texts or has no pieces for bytes")
        if any(len(WORD.findall(piece)) > 1 or "\n" in piece for piece in self.pieces):
            raise ValueError("the model has pieces that join words")
        #: Place of each piece in the agenda; the last one stands for no piece.
        self.order = np.array([-library.get_score(i) for i in range(self.size)] + [np.inf])
        # Characters without a piece of their own get numbers after the pieces.
        self.characters = np.arange(0x110000) + self.size + 1
        for piece, i in self.pieces.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        halves = [(piece[:at], piece[at:], i) for piece, i in self.pieces.items() for at in range(1, len(piece))]
        pairs = sorted((self.pieces[a] << SYMBOL | self.pieces[b], i) for a, b, i in halves if a in self.pieces and b in self.pieces)
        self.pairs, self.joined = np.array([*pairs, (1 << 62, self.size)], np.int64).T.copy()
        self.frame = [np.array([i], "<u4").tobytes() for i in (library.bos_id(), library.eos_id())]
        self.known: dict[str, bytes] = {}

    def together(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each two symbols form, or ``size`` for none."""
        pair = left << SYMBOL | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.joined[at], self.size)

    def merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Merge many short words, a pair of each at a time: all symbols left, and the word each belongs to."""
        symbols = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        word = np.repeat(np.arange(len(words)), [*map(len, words)])
        agenda = np.full(len(symbols), self.size)  # the piece that a symbol forms with the next one
        new, done = np.arange(len(symbols)), []
        while len(symbols):
            inside = new[new + 1 < len(word)]
            inside = inside[word[inside] == word[inside + 1]]
            agenda[new] = self.size
            agenda[inside] = self.together(symbols[inside], symbols[inside + 1])
            order, starts = self.order[agenda], np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(order, starts), np.diff(starts, append=len(word)))
            open_ = best < np.inf
            done.append((symbols[~open_], word[~open_]))
            first = np.flatnonzero(open_ & (order == best))
            first = first[np.diff(word[first], prepend=-1) > 0]
            symbols[first] = agenda[first]
            open_[first + 1] = False
            place = np.cumsum(open_) - 1
            symbols, word, agenda = symbols[open_], word[open_], agenda[open_]
            new = np.concatenate([place[first], np.maximum(place[first] - 1, 0)])
        symbols, word = (np.concatenate([x[i] for x in done] or [np.zeros(0, np.int64)]) for i in (0, 1))
        in_order = np.argsort(word, kind="stable")
        return symbols[in_order], word[in_order]

    @cached_property
    def tables(self) -> tuple[dict[int, int], list[float]]:
        """``pairs`` with what they form, and ``order``, for lookups one by one."""
        return dict(zip(self.pairs.tolist(), self.joined.tolist())), self.order.tolist()

    def merged_long(self, word: str) -> np.ndarray:
        """The same for a word of any length, with a heap for an agenda: its symbols."""
        symbols = self.characters[np.frombuffer(word.encode("utf-32-le"), "<u4")]
        found = self.together(symbols[:-1], symbols[1:])
        at = np.flatnonzero(found < self.size)
        agenda = [*zip(self.order[found[at]].tolist(), at.tolist(), found[at].tolist())]
        parts, after, before = array("q", symbols.tobytes()), array("i", range(1, len(word) + 1)), array("i", range(-1, len(word) - 1))
        joined, order = self.tables
        heapify(agenda)
        while agenda:
            _, left, piece = heappop(agenda)
            right = after[left]
            if parts[left] < 0 or right == len(parts) or joined.get(parts[left] << SYMBOL | parts[right]) != piece:
                continue  # one of the two has been merged since
            parts[left], parts[right] = piece, -1
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            for i in (before[left], left):
                if i >= 0 and after[i] < len(parts) and (pair := joined.get(parts[i] << SYMBOL | parts[after[i]])) is not None:
                    heappush(agenda, (order[pair], i, pair))
        left = np.array(parts)
        return left[left >= 0]

    def with_bytes(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace each character that has no piece by the pieces of its bytes."""
        alone = symbols > self.size
        points = symbols[alone] - self.size - 1
        n = np.ones(len(symbols), np.int64)
        n[alone] += (points >= 0x80).astype(int) + (points >= 0x800) + (points >= 0x10000)
        ids = np.repeat(symbols, n)
        ids[np.repeat(alone, n)] = self.bytes[np.frombuffer(points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)]
        return ids, np.repeat(word, n)

    def learn(self, words: list[str]) -> None:
        """Hold the ids of each word; the library's where it finds others."""
        short = [i for i, word in enumerate(words) if len(word) <= LONGEST]
        symbols, word = self.merged([words[i] for i in short])
        parts = [(symbols, np.array(short, np.int64)[word])]
        for i in {*range(len(words))}.difference(short):
            symbols = self.merged_long(words[i])
            parts.append((symbols, np.full(len(symbols), i)))
        symbols, word = (np.concatenate([x[i] for x in parts]) for i in (0, 1))
        in_order = np.argsort(word, kind="stable")
        ids, word = self.with_bytes(symbols[in_order], word[in_order])
        # A line end in front keeps the space that the library adds apart from the word.
        found, front = self.library.encode(["\n" + word for word in words], num_threads=1), len(self.library.encode("\n"))
        lengths = np.fromiter(map(len, found), np.int64, len(words))
        own = np.ones(lengths.sum(), bool)
        own[(np.cumsum(lengths) - lengths)[:, None] + np.arange(front)] = False
        checked, lengths = np.fromiter(chain.from_iterable(found), np.int64, len(own))[own], lengths - front
        if not (np.array_equal(ids, checked) and np.array_equal(np.bincount(word, minlength=len(words)), lengths)):
            ids = checked
        packed, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(lengths)).tolist()
        self.known |= {word: packed[start:end] for word, start, end in zip(words, [0, *ends], ends)}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text with those for begin and end, as little-endian unsigned 32-bit numbers."""
        split = [WORD.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self.known) >= WORDS:
            self.known = {}
        if new := [*set(chain.from_iterable(split)).difference(self.known)]:
            self.learn(new)
        found = [b"".join([self.frame[0], *map(self.known.__getitem__, words), self.frame[1]]) for words in split]
        for word in new:
            if len(word) > LONGEST:
                del self.known[word]
        return found


def _in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time, so that few converted texts are held at once."""
    return (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS))


def with_piece_ids(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids``: the encoding of every whole text, begin and end included.

    ``model`` is the content of a sentencepiece model file.  ``ids`` are packed as
    little-endian unsigned 32-bit numbers.  NULL is encoded like ``''``: begin and end
    only.  Repeated rows are encoded each for itself; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(model))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value  # a worker's tasks share the words it knows
        for batch in _in_slices(batches):
            ids = encoder.encode([text or "" for text in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, ids binary")


def with_text(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``text``, what the library decodes from column ``ids``; NULL ids give NULL."""
    shared = encoded.sparkSession.sparkContext.broadcast(SentencePieceProcessor(model_proto=model))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_slices(batches):
            texts = [None if ids is None else shared.value.decode(np.frombuffer(ids, "<u4").tolist()) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decoded, f"{columns}, text string")
