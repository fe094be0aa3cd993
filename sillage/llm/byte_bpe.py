"""Byte-level BPE by a lazily determinised transducer, and streaming decoding.

A sequence of tokens is the BPE encoding of its bytes exactly when no merge
crosses the border of any two neighbours, so the encoding can be read left to
right. A state holds the ways in which the last bytes may continue inside a
token; each step names the one token that ends at the new byte. Once no longer
token can reach over a byte, all tokens up to it are emitted, so the lookahead
is bounded by the longest token. States and steps are made when a text first
needs them.
"""

from __future__ import annotations

import base64
import codecs
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sillage.llm.storage import give_back_memory, no_cycle_search

# Pieces that are encoded separately: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space with no other white space beside it.
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")

STATE_LIMIT = 250_000  # states kept before the tables start anew; long runs of mixed text need more than 100,000
WORD_LIMIT = 200_000  # encoded words remembered before the memory starts anew
DECODE_BLOCK = 4096  # ids decoded at a time


class Transducer:
    """Encodes one piece of bytes with the merges that ``ranks`` (token bytes to id) stands for."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.children: list[dict[int, int]] = [{}]
        self.ends: list[int | None] = [None]
        for token, i in ranks.items():
            node = 0
            for byte in token:
                node = self.children[node].setdefault(byte, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.ends.append(None)
            self.ends[node] = i
        self.edges: tuple[dict, dict] = {}, {}
        self.parts: dict[bytes, list[bytes]] = {}
        self.pairs: dict[tuple[int | None, int], bool] = {}
        self.steps: dict[int, tuple[int, int, bool]] = {}  # by state * 256 + byte
        self.restart()

    def restart(self) -> None:
        """Forgets all states but the first."""
        start = ((None, 0),)
        self.numbers, self.states = {start: 0}, [start]
        self.steps.clear()
        if len(self.pairs) > 2 * STATE_LIMIT:
            self.pairs.clear()

    def halves(self, token: bytes) -> list[bytes]:
        """The two parts that the last merge joins into ``token`` (more if merges never reach it)."""
        parts = self.parts.get(token)
        if parts is None:
            parts, never = [token[i:i + 1] for i in range(len(token))], len(self.ranks) * 2
            while len(parts) > 2:
                ranks = [self.ranks.get(a + b, never) for a, b in zip(parts, parts[1:])]
                rank = min(ranks)
                if rank == never:
                    break
                i = ranks.index(rank)
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.parts[token] = parts
        return parts

    def edge(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """What stands at the token's left (0) or right (1) end while it is merged, and the rank that ends each."""
        known = self.edges[side].get(token)
        if known is None:
            known, part, until = [], self.tokens[token], float("inf")
            while True:
                known.append((part, until))
                if len(part) == 1:
                    break
                until, part = self.ranks[part], self.halves(part)[-side]
            known.reverse()
            self.edges[side][token] = known
        return known

    def fits(self, before: int | None, token: int) -> bool:
        """Whether merging leaves ``token`` whole and apart when it follows ``before`` (or starts a piece)."""
        known = self.pairs.get((before, token))
        if known is None:
            own = self.tokens[token]
            known = len(own) == 1 or len(self.halves(own)) == 2
            if known and before is not None:
                left, right, i, j = self.edge(before, 1), self.edge(token, 0), 0, 0
                while known:
                    (a, a_until), (b, b_until) = left[i], right[j]
                    rank = self.ranks.get(a + b)
                    known = rank is None or rank >= a_until or rank > b_until
                    if a_until == b_until == float("inf"):
                        break
                    i, j = (i + 1, j) if a_until <= b_until else (i, j + 1)
            self.pairs[before, token] = known
        return known

    def step(self, state: int, byte: int) -> tuple[int, int, bool]:
        """The next state, the token that ends at ``byte``, and whether no token can reach over it."""
        threads, ended = [], None
        for before, node in self.states[state]:
            node = self.children[node].get(byte)
            if node is None:
                continue
            if ended is None and self.ends[node] is not None and self.fits(before, self.ends[node]):
                ended = self.ends[node]
            if self.children[node]:
                threads.append((before, node))
        after = (*threads, (ended, 0))
        full = len(self.states) > STATE_LIMIT
        if full:
            self.restart()
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        found = number, ended, not threads
        if not full:
            self.steps[state << 8 | byte] = found
        return found

    def encode(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        out: list[int] = []
        ended: list[int] = []
        state, known = 0, self.steps.get
        for byte in piece:
            state, token, certain = known(state << 8 | byte) or self.step(state, byte)
            ended.append(token)
            if certain:
                out += self.standing(ended)
                ended = []
        return out + self.standing(ended)

    def standing(self, ended: list[int]) -> list[int]:
        """Of the tokens that end at each byte, those that follow one another up to the last."""
        found, at = [], len(ended)
        while at:
            found.append(ended[at - 1])
            at -= len(self.tokens[found[-1]])
        return found[::-1]


class UnevenSpace(Exception):
    """A stretch between two spaces is empty or has other white space at an end."""


class _Words(dict):
    """Ids (as bytes) of the stretches of text that follow a single space, encoded when first asked for."""

    def __init__(self, transducer: Transducer, split: regex.Pattern):
        super().__init__()
        self.transducer, self.split = transducer, split
        self.pieces: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids of any text, piece by piece."""
        return b"".join([self.pieces.get(piece) or self.new(piece) for piece in self.split.findall(text)])

    def new(self, piece: str) -> bytes:
        if len(self.pieces) > WORD_LIMIT:
            self.pieces.clear()
        ids = array("I", self.transducer.encode(piece.encode())).tobytes()
        if len(piece) < 50:
            self.pieces[piece] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise UnevenSpace
        if len(self) > WORD_LIMIT:
            self.clear()
        ids = self.encode(" " + word)
        if len(word) < 50:
            self[word] = ids
        return ids


class ByteBPE:
    """Encoder and decoder for one rank file."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, rank_file.splitlines())}
        transducer = Transducer(ranks)
        self.tokens = transducer.tokens
        self.words = _Words(transducer, regex.compile(pattern))

    def encode(self, text: str) -> bytes:
        """Ids of the text; no piece reaches over a lone space from what stands before it."""
        first, *later = text.split(" ")
        try:
            if later and (not first or first[-1].isspace()):
                raise UnevenSpace
            return self.words.encode(first) + b"".join(map(self.words.__getitem__, later))
        except UnevenSpace:
            first, *later = LONE_SPACE.split(text)
            return self.words.encode(first) + b"".join([self.words.encode(" " + word) for word in later])

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """Text block by block; a character split between blocks comes with the later one."""
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), DECODE_BLOCK):
            yield reader.decode(b"".join(map(self.tokens.__getitem__, ids[at:at + DECODE_BLOCK].tolist())))
        yield reader.decode(b"", final=True)


@lru_cache(maxsize=2)
def _coder(rank_file: bytes, pattern: str) -> ByteBPE:
    return ByteBPE(rank_file, pattern)


class ByteBPEColumns:
    """Column functions that encode text to ids and decode ids to text.

    ``rank_path`` names a rank file (a base64 token and its id per line) that
    the driver reads and sends to the workers; a vocabulary has bounded size.
    Ids are unsigned 32-bit little-endian integers in one binary value. Null
    text is empty text and has no ids; null ids decode to empty text; bytes
    that form no character decode to U+FFFD.
    """

    def __init__(self, spark: SparkSession, rank_path: str, pattern: str = SPLIT_PATTERN):
        with open(rank_path, "rb") as file:
            ranks = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            give_back_memory()
            try:
                for texts in batches:
                    with no_cycle_search():
                        ids = pa.array(map(_coder(ranks.value, pattern).encode, (t.as_py() or "" for t in texts)), pa.binary())
                    yield ids
            finally:
                # The worker lives on for other work, which needs the memory of what was learned here.
                _coder.cache_clear()
                give_back_memory()

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            coder = _coder(ranks.value, pattern)
            return pa.array(("".join(coder.decode(np.frombuffer(i.as_py() or b"", "<u4"))) for i in ids), pa.string())

        # Spark may repeat a deterministic function for each use of its result; encoding is too dear for that.
        self._encode, self._decode = encode.asNondeterministic(), decode

    def encode(self, text: Column) -> Column:
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        return self._decode(ids)
