"""Ranks documents for short texts by the terms they share, scanning the documents themselves.

All terms of the items form one Aho-Corasick automaton that is sent to every
worker. Texts are brought to terms between blanks and so are the patterns, so
a term is found only as a whole. One scan counts how many documents hold each
term, a second one scores: the automaton gives a term's number, by which its
weight and items are looked up, and each task keeps every item's best
documents. No index of the documents is built.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sillage.llm.storage import saved
from sillage.llm.words import GROUP_BYTES, buffers

BLOCK_CHARS = 4_000_000  # of items searched for in one scan; more items take more scans
HELD = 200_000  # candidates a task gathers before it keeps the best only
SALTS = 64  # groups in which an item's best are chosen before the last choice

# Bytes to bytes: A-Z to lower case, all of ASCII but letters and digits to a blank.
TERMS = bytes(32 if c < 128 and not chr(c).isalnum() else c + 32 if 65 <= c <= 90 else c for c in range(256))

DOCUMENTS, LENGTHS = -1, -2  # stand for a term where documents and their terms are counted


class Items(NamedTuple):
    """Items with terms: those of item i are ``term[first[i]:first[i + 1]]``, each ``times`` in its text."""

    ids: pa.Array
    automaton: ahocorasick.Automaton
    term: np.ndarray
    times: np.ndarray
    first: np.ndarray

    @staticmethod
    def of(ids: pa.Array, texts: pa.Array) -> Items:
        numbers: dict[bytes, int] = {}
        found = [Counter((t.as_py() or "").encode().translate(TERMS).split(b" ")) for t in texts]
        pairs = [[(numbers.setdefault(term, len(numbers)), n) for term, n in own.items() if term] for own in found]
        automaton = ahocorasick.Automaton()
        for term, number in numbers.items():
            automaton.add_word(f" {term.decode('latin-1')} ", number)
        automaton.make_automaton()
        term, times = np.array([p for own in pairs for p in own], np.int64).reshape(-1, 2).T
        sizes = np.array([len(own) for own in pairs], np.int64)
        return Items(ids.filter(pa.array(sizes > 0)), automaton, term, times, (np.cumsum(sizes) - sizes)[sizes > 0])


def _scanned(texts: pa.Array, automaton: ahocorasick.Automaton) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text the number of its terms, and which of the automaton's it holds and how often."""
    offsets, body = buffers(texts)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + GROUP_BYTES, "right")) - 1)
        line = b" ".join([b"", *[body[i:j].tobytes() for i, j in zip(offsets[a:b], offsets[a + 1:b + 1])], b""]).translate(TERMS)
        # A text of the group ends at the blank before the next one.
        ends = offsets[a + 1:b + 1] - offsets[a] + np.arange(1, b - a + 1)
        blank = np.frombuffer(line, np.uint8) == 32
        sizes = np.diff(np.searchsorted(np.flatnonzero(blank[:-1] & ~blank[1:]), ends), prepend=0)
        if len(automaton):
            hits = np.array(list(automaton.iter(line.decode("latin-1"))), np.int64).reshape(-1, 2)
        else:
            hits = np.zeros((0, 2), np.int64)
        cuts = np.searchsorted(hits[:, 0], ends, "right")
        for size, i, j in zip(sizes.tolist(), [0, *cuts.tolist()], cuts.tolist()):
            yield size, *np.unique(hits[i:j, 1], return_counts=True)
        a = b


def _statistics(documents: DataFrame, items) -> dict[int, int]:
    """How many documents hold each term, how many hold any term, and the terms of all documents together."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, totals = np.zeros(len(items.value.automaton), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for size, terms, _ in _scanned(batch.column("text"), items.value.automaton):
                held[terms] += 1
                totals += size > 0, size
        term = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(term, [DOCUMENTS, LENGTHS])), pa.array(np.append(held[term], totals))],
                                         names=["term", "n"])
    counts = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n"))
    return dict(map(tuple, counts.collect()))


class _Best:
    """The highest-scoring documents of each item so far; equal scores by id, null last."""

    def __init__(self, items: int, most: int):
        self.most, self.needed = most, np.ones(items, np.int64)
        self.limit, self.size, self.held = HELD + 2 * most * items, 0, []

    def add(self, doc_id, scores: np.ndarray) -> None:
        item = np.flatnonzero(scores >= self.needed)
        if len(item):
            self.held.append((item, scores[item], doc_id))
            self.size += len(item)
            if self.size > self.limit:
                kept = self.kept()
                full = kept.groupby("item")["score"].agg(["size", "min"]).query(f"size == {self.most}")
                self.needed[full.index] = full["min"]
                self.held, self.size = [(kept["item"].to_numpy(), kept["score"].to_numpy(), kept["doc_id"].to_numpy())], len(kept)

    def kept(self) -> pd.DataFrame:
        ids = [i if isinstance(i, np.ndarray) else np.full(len(item), i, object) for item, _, i in self.held]
        columns = [np.concatenate([np.zeros(0, np.int64), *(h[i] for h in self.held)]) for i in (0, 1)]
        found = pd.DataFrame({"item": columns[0], "score": columns[1], "doc_id": np.concatenate([np.zeros(0, object), *ids])})
        return found.sort_values(["item", "score", "doc_id"], ascending=[True, False, True]).groupby("item").head(self.most)


def _scored(documents: DataFrame, items, counts: dict[int, int], most: int, schema: str) -> DataFrame:
    """Each task's best documents for each item, as ``item`` (its number), ``item_id``, ``doc_id`` and ``score``."""
    total, lengths = counts.get(DOCUMENTS, 0), max(counts.get(LENGTHS, 0), 1)
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(items.value.automaton))],
                      np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = items.value
        best, value = _Best(len(own.ids), most), np.zeros(len(weight), np.int64)
        ids = None
        for batch in batches:
            ids = batch.column("doc_id")
            for doc_id, (size, terms, times) in zip(ids.to_pylist(), _scanned(batch.column("text"), own.automaton)):
                if len(terms):
                    norm = 12 * (75 + 25 * size * total // lengths)
                    value[terms] = weight[terms] * (1_000_000_000 * times // (1000 * times + norm))
                    best.add(doc_id, np.add.reduceat(value[own.term] * own.times, own.first))
                    value[terms] = 0
        if ids is not None:
            kept = best.kept()
            yield pa.RecordBatch.from_arrays([pa.array(kept["item"]), own.ids.take(pa.array(kept["item"])),
                                              pa.array(kept["doc_id"].tolist(), ids.type), pa.array(kept["score"])],
                                             names=["item", "item_id", "doc_id", "score"])
    return documents.mapInArrow(score, schema)


def search(documents: DataFrame, items: DataFrame, most: int = 20, text: str = "text", doc_id: str = "doc_id",
           item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """The ``most`` best documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased. The score is BM25 in whole numbers (k1 = 1.2, b = 0.25): rare terms
    count more, repeats ever less, and long documents need more of them; a
    term counts as often as the item repeats it. Scores are above 0; equal
    ones are ordered by ``doc_id``, null last. Null and empty texts have no
    terms; repeated rows, of documents or items, count as rows of their own.
    """
    spark = documents.sparkSession
    corpus = documents.select(documents[f"`{doc_id}`"].alias("doc_id"), documents[f"`{text}`"].alias("text"))
    wanted = items.select(items[f"`{item_id}`"].alias("item_id"), items[f"`{item_text}`"].alias("text"))
    parts = math.ceil((wanted.agg(F.sum(F.char_length("text"))).first()[0] or 0) / BLOCK_CHARS) or 1
    kinds = {name: frame.schema[name].dataType.simpleString() for name, frame in (("item_id", wanted), ("doc_id", corpus))}
    schema = f"item long, item_id {kinds['item_id']}, doc_id {kinds['doc_id']}, score long"
    found = []
    for part in range(parts):
        own = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        block = spark.sparkContext.broadcast(Items.of(own["item_id"].combine_chunks(), own["text"].combine_chunks()))
        scored = _scored(corpus, block, _statistics(corpus, block), most, schema)
        order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
        salted = Window.partitionBy("item", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))).orderBy(*order)
        few = scored.withColumn("rank", F.row_number().over(salted)).where(F.col("rank") <= most)
        ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= most)
        found.append(saved(ranked.select("item_id", "rank", "doc_id", "score"), "ranked"))
    return reduce(DataFrame.union, found)
