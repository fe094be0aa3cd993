"""Mixes the sources of a corpus in given proportions, as blocks of equal length.

The words of each source are packed into blocks. The mix is a row of slots in
shards: every shard draws how many of its slots each source gets (multinomial
draws that together meet the sources' targets), and a source's slots go
through its blocks in a pseudorandom order, all of them once before any comes
again. Slots and blocks meet in one join by block number.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillage.llm.places import group_key, numbered
from sillage.llm.storage import as_document
from sillage.llm.words import mixed

BLOCK_WORDS = 512
SHARD_SLOTS = 4096
MAX_SOURCES = 100_000  # their sizes and shares are handled as one array

SLOTS = "array<struct<source: int, block: bigint, words: int>>"


class Mix(NamedTuple):
    """``documents``: ``document``, ``row``, ``size``, ``source_size`` and ``target`` of each input row.

    ``pieces``: what the mix takes, as ``shard``, ``slot``, ``at`` (first word
    within the slot), ``row``, ``words`` (how many) and, if asked for, ``text``.
    """

    documents: DataFrame
    pieces: DataFrame

    def texts(self) -> DataFrame:
        """The mix itself: the text of each ``slot`` of each ``shard``."""
        parts = F.sort_array(F.collect_list(F.struct("at", "text")))
        return self.pieces.groupBy("shard", "slot").agg(F.array_join(F.transform(parts, lambda p: p["text"]), " ").alias("text"))


def targets(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Shares of the sum of ``sizes`` by weight, none above ``most`` times its size; the excess goes to the others."""
    out, left = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size]
    rest = float(sum(sizes))
    while left:
        each = rest / sum(weights[i] for i in left)
        full = [i for i in left if each * weights[i] > most * sizes[i]]
        for i in full or left:
            out[i] = float(most * sizes[i]) if full else each * weights[i]
        rest -= sum(most * sizes[i] for i in full)
        left = [i for i in left if i not in set(full)] if full else []
    return out


def permuted(at: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)`` chosen by ``key`` sends ``at``, element by element.

    A Feistel network permutes the next power of four; results outside the
    range go through it again until they fall inside.
    """
    out, left = at.astype(np.uint64), np.arange(len(at))
    half = np.maximum(np.ceil(np.log2(np.maximum(size, 2).astype(float) + 1) / 2), 1).astype(np.uint64)
    while len(left):
        value, width, own = out[left], half[left], key[left]
        mask = (np.uint64(1) << width) - np.uint64(1)
        high, low = value >> width, value & mask
        for turn in range(4):
            high, low = low, high ^ (mixed(mixed(own + np.uint64(turn)) + low) & mask)
        out[left] = high << width | low
        left = left[out[left] >= size[left].astype(np.uint64)]
    return out.astype(np.int64)


def drawn(total: np.ndarray, slots: int, seed: list[int]) -> np.ndarray:
    """How many of ``slots`` each source gets: drawn in proportion to ``total``, never more than that."""
    pick, got = np.random.default_rng(seed), np.zeros_like(total)
    while slots:
        left = total - got
        new = np.minimum(pick.multinomial(slots, left / left.sum()), left)
        got, slots = got + new, slots - int(new.sum())
    return got


def shard_counts(wanted: set[int], total: np.ndarray, slots: int, seed: int):
    """(shard, slots of each source there, slots of each source in earlier shards) for the wanted shards.

    Halves the row of shards again and again, so no task needs the draws of
    the others, and all draws together give each source its ``total``.
    """
    def halved(lo, hi, own, before):
        if not any(lo <= shard < hi for shard in wanted):
            return
        if hi - lo == 1:
            yield lo, own, before
            return
        middle = (lo + hi) // 2
        first = drawn(own, (middle - lo) * slots, [seed, lo, hi])
        yield from halved(lo, middle, first, before)
        yield from halved(middle, hi, own - first, before + first)
    yield from halved(0, -(-int(total.sum()) // slots), total, np.zeros_like(total))


def _slots(sizes: np.ndarray, words: np.ndarray, block: int, shard_slots: int, seed: int):
    """Column function: for each shard number, the source, block and number of words of each slot."""
    rounds, rest = np.divmod(words, np.maximum(sizes, 1))
    blocks, full = -(-sizes // block), sizes // block
    total = rounds * blocks + -(-rest // block)

    @F.arrow_udf(SLOTS)
    def slots_of(shards: pa.Array) -> pa.Array:
        found = []
        for shard, own, before in shard_counts(set(shards.to_pylist()), total, shard_slots, seed):
            source = np.repeat(np.arange(len(own)), own)
            number = np.arange(len(source)) - np.repeat(np.cumsum(own) - own, own) + before[source]
            again, at = np.divmod(number, blocks[source])
            key = mixed(mixed(source.astype(np.uint64) + np.uint64(seed << 32)) + again.astype(np.uint64))
            inner = at < full[source]  # the shorter last block keeps its place
            at[inner] = permuted(at[inner], full[source][inner], key[inner])
            cut = (number == total[source] - 1) & (rest[source] > 0)
            length = np.where(cut, (rest[source] - 1) % block + 1, block)
            order = np.random.default_rng([seed, shard]).permutation(len(source))
            found.append((shard, source[order], at[order], length[order]))
        place = {shard: i for i, (shard, *_) in enumerate(found)}
        found = [found[place[shard]] for shard in shards.to_pylist()]
        ends = np.cumsum([0, *(len(own) for _, own, _, _ in found)])
        columns = [np.concatenate([np.zeros(0, np.int64), *(row[i] for row in found)]) for i in (1, 2, 3)]
        slots = pa.StructArray.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int64()),
                                            pa.array(columns[2], pa.int32())], names=["source", "block", "words"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), slots)
    return slots_of, -(-int(total.sum()) // shard_slots)


def _cut(block: int):
    """Column function: the words of a text, cut where its blocks end."""
    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array, before: pa.Array) -> pa.Array:
        out = []
        for text, start in zip(texts, before.to_pylist()):
            words = (text.as_py() or "").encode().split()
            ends = [0, *range(block - start % block, len(words), block), len(words)]
            out.append([b" ".join(words[a:b]).decode() for a, b in zip(ends, ends[1:])] if words else [])
        return pa.array(out, pa.list_(pa.string()))
    return cut


def mix_sources(documents: DataFrame, weights: tuple[float, ...], most: float = 3, text: str = "text", doc_id: str = "doc_id",
                source: str = "source", texts: bool = True, block: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS,
                seed: int = 0, leave_out: tuple[str, ...] = ()) -> Mix:
    """Takes words from each source until its share of the mix is met.

    Words are separated by white space. The mix has as many words as the
    corpus. Sources, ordered by code point with null last, take the
    ``weights`` in turn; none gives more than ``most`` times its words, nor
    any document more than that, rounded up, times its own. A source's last
    slot is cut so that its share is met to the word. The same rows give the same mix, in whatever files
    they come. Null and empty texts have no words and give none; repeated
    rows count as rows of their own; an empty table gives an empty mix.
    """
    spark = documents.sparkSession
    rows = documents.select(
        as_document(documents, leave_out), group_key(documents[f"`{source}`"]).alias("source"),
        F.coalesce(F.regexp_count(documents[f"`{text}`"], F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), documents[f"`{doc_id}`"], documents[f"`{text}`"]).alias("mark"),
        F.monotonically_increasing_id().alias("row"), *([documents[f"`{text}`"].alias("text")] if texts else []))
    placed = numbered(rows, "source", ["mark", "row"], "size")
    found = placed.groupBy("source").agg(F.max("total")).limit(MAX_SOURCES + 1).collect()
    if len(found) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources: join small ones first")
    found = sorted(map(tuple, found), key=lambda s: (s[0] == "", s[0]))
    sizes = [size for _, size in found]
    shares = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most)
    sources = spark.createDataFrame([(name, i, share) for i, ((name, _), share) in enumerate(zip(found, shares))],
                                    "source string, number int, target double")
    placed = placed.join(F.broadcast(sources), "source")
    slots, shards = _slots(np.array(sizes, np.int64), np.array([round(s) for s in shares], np.int64), block, shard_slots, seed)
    taken = (spark.range(shards).select(F.col("id").alias("shard"), F.posexplode(slots(F.col("id"))))
             .select("shard", F.col("pos").alias("slot"), "col.source", "col.block", F.col("col.words").alias("length")))
    first, last = F.floor(F.col("before") / block), F.floor((F.col("before") + F.col("size") - 1) / block)
    parts = placed.where("size > 0").select(
        F.col("number").alias("source"), "row", "before", "size", first.alias("first"),
        F.posexplode(_cut(block)(F.col("text"), F.col("before")) if texts else F.sequence(first, last)))
    start = F.greatest(F.lit(0), F.col("before") - F.col("block") * block)
    end = F.least(F.col("before") + F.col("size") - F.col("block") * block, F.col("length"))
    pieces = parts.withColumn("block", F.col("first") + F.col("pos")).join(taken, ["source", "block"]).where(start < end)
    return Mix(placed.select("document", "row", "size", F.col("total").alias("source_size"), "target"),
               pieces.select("shard", "slot", start.alias("at"), "row", (end - start).alias("words"),
                             *([F.call_function("substring_index", "col", F.lit(" "), (end - start).cast("int")).alias("text")] if texts else [])))
