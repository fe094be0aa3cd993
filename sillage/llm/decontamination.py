"""Finds benchmark passages in a corpus by winnowing.

Every window of ``window`` words is represented by the smallest hash among its
runs of ``gram`` words. A passage that a document shares with a benchmark item
over at least ``window`` words has the same smallest hash in both, so no such
passage can be missed. Documents' hashes are looked up in a bit table of the
benchmark's; the windows around each hit are then joined with the benchmark's
windows by a 128-bit digest of their words, which settles every hit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillage.llm.storage import as_document, saved
from sillage.llm.words import PUNCTUATION, Words, grams, words

FILTER_BITS = 25  # the bit table has 2^25 bits (4 MB) however large the benchmark is

WINDOWS = "n_words bigint, windows array<struct<start: int, length: int, digest: binary, fingerprint: bigint>>"


def _fingerprints(found: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all full windows within a row, and the smallest gram hash of each."""
    runs = grams(found.hash, gram)
    n = len(found.hash) - window + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = runs[:n].copy()
    for j in range(1, window - gram + 1):
        np.minimum(least, runs[j:n + j], out=least)
    at = np.flatnonzero(np.arange(n) + window <= found.last()[:n])
    return at, least[at]


def _short(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all runs of ``length`` words within a row."""
    runs = grams(found.hash, length) + np.uint64(length)
    at = np.flatnonzero(np.arange(len(runs)) + length <= found.last()[:len(runs)])
    return at, runs[at]


def _rows(texts: pa.Array, pick) -> pa.Array:
    """One WINDOWS struct per text from what ``pick`` yields: (length, starts, fingerprints) per group."""
    counts, windows = [], []
    for found in words(texts, PUNCTUATION):
        counts += np.diff(found.first).tolist()
        own: list[list] = [[] for _ in found.rows]
        for length, at, prints in pick(found):
            row = np.searchsorted(found.first, at, "right") - 1
            for i, a, p in zip(row.tolist(), at.tolist(), prints.view(np.int64).tolist()):
                digest = xxhash.xxh3_128_digest(found.text(a, a + length))
                own[i].append({"start": a - int(found.first[i]), "length": length, "digest": digest, "fingerprint": p})
        windows += own
    kind = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("digest", pa.binary()), ("fingerprint", pa.int64())])
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(windows, pa.list_(kind))],
                                      names=["n_words", "windows"])


def _item_windows(window: int, gram: int):
    @F.arrow_udf(WINDOWS)
    def windows_of(texts: pa.Array) -> pa.Array:
        def pick(found):
            yield window, *_fingerprints(found, window, gram)
            sizes = np.diff(found.first)
            for length in range(1, window):
                at, prints = _short(found, length)
                whole = np.isin(at, found.first[:-1][sizes == length])
                yield length, at[whole], prints[whole]
        return _rows(texts, pick)
    return windows_of


def _document_windows(window: int, gram: int, short: list[int], table):
    @F.arrow_udf(WINDOWS)
    def windows_of(texts: pa.Array) -> pa.Array:
        bits = table.value

        def known(at, prints):
            bit = prints & np.uint64((1 << FILTER_BITS) - 1)
            hit = (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1
            return at[hit == 1], prints[hit == 1]

        def pick(found):
            yield window, *known(*_fingerprints(found, window, gram))
            for length in short:
                yield length, *known(*_short(found, length))
        return _rows(texts, pick)
    return windows_of


def _bit_table(fingerprints: DataFrame) -> np.ndarray:
    """The set of fingerprints as a table of 2^FILTER_BITS bits, built in Spark."""
    bit = F.col("fingerprint").bitwiseAND((1 << FILTER_BITS) - 1) + 1
    parts = (fingerprints.groupBy(F.bitmap_bucket_number(bit).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    table = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in parts:
        at = (row.part - 1) * 4096
        table[at:at + 4096] = np.frombuffer(row.bits, np.uint8)
    return table


def _covered(spans: Column) -> Column:
    """Number of words inside any of the sorted (start, length) spans."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(seen, span):
        end = span["start"] + span["length"]
        new = F.greatest(F.lit(0), end - F.greatest(seen["end"], span["start"]))
        return F.struct(F.greatest(seen["end"], end).alias("end"), (seen["n"] + new).alias("n"))
    return F.aggregate(spans, zero, add, lambda seen: seen["n"])


def find_overlaps(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = 10, gram: int = 5,
                  leave_out: tuple[str, ...] = ()) -> DataFrame:
    """Each document with the words that benchmark items share with it.

    Words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased. A passage of ``window`` words of an item counts wherever it
    occurs; an item with fewer words counts as a whole, one without words
    never. Returns one row per input row, repeated rows included: ``document``
    (without the columns named in ``leave_out``), ``n_words``, ``n_hit``
    (words inside any shared passage), ``spans`` (start and length in words of
    each shared window) and ``item_ids`` (distinct, sorted as text). Null text
    has no words; items without an id count in ``n_hit`` but are not listed.
    """
    spark = documents.sparkSession
    items = saved(benchmark.select(F.col(item_id).cast("string").alias("item"),
                                   F.inline(_item_windows(window, gram)(F.col(item_text))["windows"])),
                  "benchmark_windows")
    short = [r.length for r in items.where(F.col("length") < window).select("length").distinct().collect()]
    table = spark.sparkContext.broadcast(_bit_table(items))
    found = saved(documents.select(as_document(documents, leave_out), F.monotonically_increasing_id().alias("row"),
                                   _document_windows(window, gram, short, table)(F.col(text)).alias("found"))
                  .select("document", "row", "found.*"), "document_windows")
    by_window = items.groupBy("digest").agg(F.collect_set("item").alias("items"))
    hits = (found.select("row", F.inline("windows")).drop("fingerprint").join(by_window, "digest")
            .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("spans"),
                                F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids")))
    # Few documents have any: written first, they are known to be few and go to the texts, not the texts to them.
    hits = saved(hits, "overlaps")
    none = F.array().cast("array<struct<start: int, length: int>>")
    return found.join(hits, "row", "left").select(
        "document", "n_words", F.coalesce(_covered(F.col("spans")), F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("spans", none).alias("spans"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
