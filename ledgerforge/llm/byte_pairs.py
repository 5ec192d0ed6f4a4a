"""Byte-level BPE as a finite-state transducer, and streaming decoding.

A sequence of tokens is the BPE encoding of its bytes exactly when every two neighbours
are, so each prefix of a text has one possible last token, and encoding can run from left
to right.  The transducer reads bytes; a state is the bytes whose tokens still depend on
what follows.  A token is emitted as soon as all open readings share it, which bounds the
bytes held back by the vocabulary.  States and transitions are compiled from the merges
when a text first needs them.

A state doesn't know the token before its bytes, which keeps states few.  So every new
pair of emitted neighbours is checked against the merges; a piece with a pair that can't
stand together, which is rare, is merged step by step instead.
"""

from __future__ import annotations

import base64
import codecs
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits a text into pieces that are encoded separately.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Checked pairs of tokens, encoded pieces and compiled states held at most; a full table starts anew.
PAIRS = 400_000
PIECES = 300_000
STATES = 150_000
#: Texts converted at once.
ROWS = 256
#: Token ids decoded at once.
BLOCK = 1 << 14


def _ranges(name: str) -> str:
    """The characters of the basic plane with property ``name``, as ranges."""
    plane = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    return "".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in regex.findall(f"{name}+", plane))


SPACE, LETTER, NUMBER = map(_ranges, (r"\s", r"\p{L}", r"\p{N}"))
#: ``SPLIT`` for the built-in matcher, which knows no properties but is three times as fast.
BASIC_SPLIT = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTER}]+| ?[{NUMBER}]+| ?[^{SPACE}{LETTER}{NUMBER}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)


def split(text: str) -> list[str]:
    """The pieces of a text; one with characters beyond the basic plane takes the slower matcher."""
    basic = len(text.encode("utf-16-le")) == 2 * len(text)
    return BASIC_SPLIT.findall(text) if basic else regex.findall(SPLIT, text)


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class State:
    """Bytes whose tokens are still open, and what is compiled so far.

    ``last[i]`` is the last token of the encoding of the first ``i`` bytes; ``starts`` are
    the places where a token that goes on can begin.
    """

    __slots__ = ("pending", "last", "starts", "steps", "rest")

    def __init__(self, pending: bytes, last: list[bytes], starts: list[int]) -> None:
        self.pending, self.last, self.starts = pending, last, starts
        self.steps: dict[int, tuple[State, tuple[int, ...]]] = {}
        self.rest: tuple[int, ...] | None = None


class Transducer:
    """Encodes pieces of text under the given ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.beginnings = {token[:i] for token in ranks for i in range(1, len(token))}
        self.split: dict[bytes, list[bytes]] = {}
        self.pieces: dict[str, bytes] = {}
        self.pairs: set[tuple[int, int]] = set()
        self.forget_states()

    def forget_states(self) -> None:
        self.start = State(b"", [b""], [0])
        self.states = {b"": self.start}

    def merged(self, text: bytes, parts_left: int = 1) -> list[bytes]:
        """The merges one by one, lowest rank first, until none applies or so many parts are left."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > parts_left:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def halves(self, token: bytes) -> list[bytes]:
        """The two tokens whose merge makes ``token``."""
        if token not in self.split:
            self.split[token] = self.merged(token, 2)
        return self.split[token]

    def neighbours(self, a: bytes, b: bytes) -> bool:
        """Whether ``b`` can follow ``a`` in an encoding; anything can follow nothing.

        Undoes the merges beside the seam, newest first.  If at any time a merge across
        the seam would have come before the one undone last, the tokens can't meet.
        """
        limit = len(self.ranks)
        while a and self.ranks.get(a + b, limit) >= limit:
            if len(a) == len(b) == 1:
                return True
            if self.ranks[a] > self.ranks[b]:
                limit, a = self.ranks[a], self.halves(a)[1]
            else:
                limit, b = self.ranks[b] + 1, self.halves(b)[0]
        return not a

    def ids_up_to(self, last: list[bytes], end: int) -> tuple[int, ...]:
        ids = []
        while end:
            ids.append(self.ranks[last[end]])
            end -= len(last[end])
        return tuple(reversed(ids))

    def longer(self, state: State, byte: int) -> State:
        """``state`` with one more byte held back."""
        text = state.pending + bytes((byte,))
        suffixes = [(i, text[i:]) for i in state.starts]
        last = next(t for i, t in suffixes if t in self.ranks and self.neighbours(state.last[i], t))
        return State(text, [*state.last, last], [i for i, t in suffixes if t in self.beginnings] + [len(text)])

    def held_back(self, pending: bytes) -> State:
        """The state that holds back ``pending``, built on the longest known beginning."""
        known = next(i for i in range(len(pending), -1, -1) if pending[:i] in self.states)
        state = self.states[pending[:known]]
        for byte in pending[known:]:
            state = self.longer(state, byte)
        return state

    def compile_step(self, state: State, byte: int) -> tuple[State, tuple[int, ...]]:
        """Read one more byte, and emit what all open readings share."""
        read = self.longer(state, byte)
        ends = set(read.starts)
        while len(ends) > 1:
            end = max(ends)
            ends.remove(end)
            ends.add(end - len(read.last[end]))
        settled = ends.pop()
        open_bytes = read.pending[settled:]
        if open_bytes not in self.states:
            self.states[open_bytes] = read if not settled else self.held_back(open_bytes)
        state.steps[byte] = self.states[open_bytes], self.ids_up_to(read.last, settled)
        return state.steps[byte]

    def piece(self, piece: bytes) -> tuple[int, ...]:
        """The ids of one piece."""
        if piece in self.ranks:
            return (self.ranks[piece],)
        state, ids = self.start, []
        for byte in piece:
            state, out = state.steps.get(byte) or self.compile_step(state, byte)
            if out:
                ids += out
        if state.rest is None:
            state.rest = self.ids_up_to(state.last, len(state.pending))
        ids += state.rest
        if not self.pairs.issuperset(zip(ids, ids[1:])):
            new = {*zip(ids, ids[1:])} - self.pairs
            if not all(self.neighbours(self.tokens[a], self.tokens[b]) for a, b in new):
                return tuple(self.ranks[token] for token in self.merged(piece))
            self.pairs |= new
        return tuple(ids)

    def new_piece(self, piece: str) -> bytes:
        """The ids of a piece not held yet, four bytes each."""
        if len(self.pieces) >= PIECES:
            self.pieces.clear()
        if len(self.pairs) >= PAIRS:
            self.pairs.clear()
        if len(self.states) >= STATES:
            self.forget_states()
        self.pieces[piece] = found = array("i", self.piece(piece.encode())).tobytes()
        return found

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        held = self.pieces.get
        return np.frombuffer(b"".join([held(piece) or self.new_piece(piece) for piece in split(text)]), np.int32)


def decoded(ids: np.ndarray, tokens: list[bytes]) -> str:
    """The text of ``ids``, block by block; a character may be spread over tokens and blocks.

    Bytes that aren't UTF-8 become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    blocks = (ids[i : i + BLOCK].tolist() for i in range(0, len(ids), BLOCK))
    return "".join(decoder.decode(b"".join(map(tokens.__getitem__, block))) for block in blocks) + decoder.decode(b"", True)


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, ``ROWS`` at a time, so that few converted texts are held at once."""
    return (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS))


def with_token_ids(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, ids``: the BPE encoding of every whole text; no ids for NULL or ``''``."""
    shared = docs.sparkSession.sparkContext.broadcast(Transducer(ranks))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = shared.value  # a worker's tasks share what it compiles
        for batch in in_slices(batches):
            ids = [transducer.encode(text.as_py() or "") for text in batch["text"]]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], column], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, ids array<int>")


def with_text(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``text``, decoded from column ``ids``; NULL ids give NULL."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [decoded(ids.values.to_numpy(), shared.value) if ids.is_valid else None for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, "text"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(texts, f"{columns}, text string")
