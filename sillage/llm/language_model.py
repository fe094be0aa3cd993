"""Interpolated modified Kneser-Ney bigram model, counted in Spark and mapped into memory by the workers.

Words are 64-bit hashes. Tasks count word pairs in sorted arrays and send them
to the shard of the pair, where they are merged; a frequent word's followers
are thus spread over all shards. What each shard knows of first and of second
words goes on, a row for each word, to the shards of those words. Shards are
ranges of the hash, so their files, one after another, are one sorted array per
model part. Workers map the files and look up the sorted pairs of many texts at
a time.

Files of a pair shard: ``pairs`` (hash of both words) and ``times`` (how
often). Files of a shard of second words: ``words`` and ``seen`` (times,
different words before). Files of a shard of first words: ``firsts`` and
``after`` (words that follow, and how many different ones follow once, twice
and more often).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillage.llm.storage import as_document, mapped, saved, write_file
from sillage.llm.words import FACTOR, WHITE_SPACE, Words, mixed, words
from sillage.session import run_dir

SHARD_BYTES = 24 << 20  # text that one shard stands for
STEP_WORDS = 1 << 21  # words counted or scored at a time
START, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)  # stand before and after a text


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first * np.uint64(FACTOR) + second)


def _shard(h: np.ndarray, shards: int) -> np.ndarray:
    return ((h >> np.uint64(48)) * np.uint64(shards) >> np.uint64(16)).astype(np.int64)


def _pairs(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and second word of each token with the one before it, and the number of tokens of each row."""
    at = found.first[1:]
    second = np.insert(found.hash, at, END)
    sizes = np.diff(found.first) + 1
    first = np.concatenate([[START], second[:-1]]).astype(np.uint64)
    first[np.cumsum(sizes) - sizes] = START
    return first, second, sizes


def _summed(keys: tuple[np.ndarray, ...], *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in ascending order, first one foremost, and the values added up for each."""
    order = np.lexsort(keys[::-1])
    keys = tuple(k[order] for k in keys)
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    at = np.flatnonzero(new)
    return *(k[at] for k in keys), *(np.add.reduceat(v[order], at) if len(at) else v for v in values)


def _blobs(shards: int, keys: np.ndarray, *columns: np.ndarray) -> list[tuple[int, list[bytes]]]:
    """For each shard that has some of the ``keys``, its number and its stretch of each column."""
    number = _shard(keys, shards).astype(np.uint16)
    order = np.argsort(number, kind="stable")
    cuts, columns = np.searchsorted(number[order], np.arange(shards + 1)), [c[order] for c in columns]
    return [(s, [c[a:b].tobytes() for c in columns]) for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]


def _merged(batches: Iterator[pa.RecordBatch], keys: str, counts: str, width: int = 1) -> tuple[np.ndarray, ...]:
    """Distinct keys in ascending order and their counts (``width`` numbers each) added up over all batches.

    New rows are merged whenever they outnumber the merged ones, so what is
    held grows with the distinct keys, not with the rows.
    """
    held, n, most = [], 0, STEP_WORDS

    def merge():
        *columns, numbers = (np.concatenate(x) for x in zip(*held))
        held.clear()
        *columns, numbers = _summed(tuple(columns), numbers)
        return *columns, numbers.astype("<u4")
    for batch in batches:
        for row in range(len(batch)):
            held.append((*(np.frombuffer(batch[k][row].as_buffer(), "<u8") for k in keys),
                         np.frombuffer(batch[counts][row].as_buffer(), "<u4").reshape(-1, width)))
            n += len(held[-1][0])
            if n > most:
                held.append(merge())
                n = len(held[0][0])
                most = max(STEP_WORDS, 2 * n)
    return merge()


class Model(NamedTuple):
    """Where the model lies and its corpus-wide numbers."""

    pair_files: list[str]
    word_files: list[str]
    first_files: list[str]
    tokens: int
    vocabulary: int
    different_pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    one_word_left: float  # what discounting leaves for words never seen

    def open(self) -> dict[str, list[np.ndarray]]:
        """The mapped files of each part, in shard order."""
        parts = (("pairs", "times", self.pair_files), ("words", "seen", self.word_files), ("firsts", "after", self.first_files))
        return {part: [mapped(f"{name}.{part}", kind) for name in names]
                for keys, values, names in parts for part, kind in ((keys, "<u8"), (values, "<u4"))}


def _discounts(often: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, from how many things were counted 1 to 4 times."""
    n = np.maximum(often.astype(float), 1e-9)
    y = n[0] / (n[0] + 2 * n[1])
    taken = np.array([0, 1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]])
    fits = often[:3].all() and (taken[1:] > 0).all() and (taken[1:] < [1, 2, 3]).all()
    return taken if fits else np.array([0, 0.5, 1.0, 1.5])


def _often(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def fit(documents: DataFrame, text: str = "text") -> Model:
    """Counts all pairs of neighbouring words in the whole texts; null is an empty text.

    Words are separated by white space, A-Z lower-cased; an end mark follows
    each text's last word.
    """
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards, folder = min(1 + size // SHARD_BYTES, 1 << 16), run_dir(documents.sparkSession, "language_model")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def flush():
            first, second = (np.concatenate(x) for x in zip(*held))
            first, second, times = _summed((first, second), np.ones(len(first), np.uint32))
            rows = _blobs(shards, _pair(first, second), first, second, times.astype("<u4"))
            return pa.RecordBatch.from_pylist([dict(zip(("shard", "a", "b", "c"), (s, *own))) for s, own in rows], schema=COUNTED)
        for batch in batches:
            for found in words(batch["text"], WHITE_SPACE):
                held.append(_pairs(found)[:2])
                n += len(held[-1][0])
                if n > STEP_WORDS:
                    yield flush()
                    held, n = [], 0
        if n:
            yield flush()

    def merge_pairs(shard: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second, times = _merged(batches, "ab", "c")
        times, name = times[:, 0], f"{folder}/{uuid4().hex}"
        key = _pair(first, second)
        order = np.argsort(key)
        write_file(f"{name}.pairs", [key[order]])
        write_file(f"{name}.times", [times[order]])
        yield pa.RecordBatch.from_pylist([{"part": "pairs", "shard": shard[0].as_py(), "file": name, "numbers": [len(key), *_often(times)]}], schema=SENT)
        for part, word, numbers in (("words", second, (times, np.ones(len(times), np.uint32))),
                                    ("firsts", first, (times, times == 1, times == 2, times > 2))):
            word, *numbers = _summed((word,), *numbers)
            rows = _blobs(shards, word, word, np.stack([x.astype("<u4") for x in numbers], 1))
            yield pa.RecordBatch.from_pylist([{"part": part, "shard": s, "a": a, "b": b} for s, (a, b) in rows], schema=SENT)

    def merge_words(group: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard = (x.as_py() for x in group)
        if part == "pairs":  # merged already; only the files' names travel
            yield from (b.select(LISTED.names) for b in batches)
            return
        word, numbers = _merged(batches, "a", "b", 2 if part == "words" else 4)
        name, found = f"{folder}/{uuid4().hex}", []
        write_file(f"{name}.{part}", [word])
        write_file(f"{name}.{'seen' if part == 'words' else 'after'}", [numbers.tobytes()])
        if part == "words":
            total, before = numbers.T
            found = [len(word), int(total.sum(dtype=np.int64)), *_often(before), *(int((before == k).sum()) for k in (1, 2)), int((before > 2).sum())]
        yield pa.RecordBatch.from_pylist([{"part": part, "shard": shard, "file": name, "numbers": found}], schema=LISTED)

    counted = documents.select(F.col(text).alias("text")).mapInArrow(count, "shard int, a binary, b binary, c binary")
    listed = "part string, shard int, file string, numbers array<long>"
    sent = counted.groupBy("shard").applyInArrow(merge_pairs, f"{listed}, a binary, b binary")
    files = saved(sent.groupBy("part", "shard").applyInArrow(merge_words, listed), "language_model_files").collect()
    pairs, own, firsts = (sorted((r for r in files if r.part == part), key=lambda r: r.shard) for part in ("pairs", "words", "firsts"))
    of_pairs = np.array([r.numbers for r in pairs], np.int64).reshape(-1, 5).sum(0)
    of_words = np.array([r.numbers for r in own], np.int64).reshape(-1, 9).sum(0)
    word_discounts = _discounts(of_words[2:6])
    left = float((word_discounts[1:] * of_words[6:]).sum() / max(of_pairs[0], 1)) if own else 1.0
    return Model(*([r.file for r in x] for x in (pairs, own, firsts)), int(of_words[1]), int(of_words[0]), int(of_pairs[0]),
                 _discounts(of_pairs[1:]), word_discounts, left / (int(of_words[0]) + 1))


COUNTED = pa.schema([("shard", pa.int32()), *((x, pa.binary()) for x in "abc")])
LISTED = pa.schema([("part", pa.string()), ("shard", pa.int32()), ("file", pa.string()), ("numbers", pa.list_(pa.int64()))])
SENT = pa.schema([*LISTED, ("a", pa.binary()), ("b", pa.binary())])


def _found(wanted: np.ndarray, keys: list[np.ndarray], values: list[np.ndarray], width: int = 1) -> np.ndarray:
    """Values of the sorted ``wanted`` keys in the shards' sorted arrays, 0 where there is none."""
    out = np.zeros((len(wanted), width), np.int64)
    ends = np.searchsorted(wanted, np.array([k[-1] for k in keys], np.uint64), "right") if keys else []
    a = 0
    for b, own, value in zip(ends, keys, values):
        if b > a:
            at = np.searchsorted(own, wanted[a:b])
            hit = own[at] == wanted[a:b]
            out[a:b][hit] = value.reshape(-1, width)[at[hit]]
        a = b
    return out


def _token_scores(model: Model, files: dict, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 probability of each second word after its first, and how often the second was seen."""
    def look_up(keys: np.ndarray, part: str, value: str, width: int = 1) -> np.ndarray:
        different, back = np.unique(keys, return_inverse=True)
        return _found(different, files[part], files[value], width)[back]
    seen, before = look_up(second, "words", "seen", 2).T
    alone = (before - model.word_discounts[np.minimum(before, 3)]) / max(model.different_pairs, 1) + model.one_word_left
    times = look_up(_pair(first, second), "pairs", "times")[:, 0]
    total, once, twice, more = look_up(first, "firsts", "after", 4).T
    taken = np.stack([once, twice, more], 1) @ model.pair_discounts[1:]
    known = np.maximum(total, 1)
    together = np.where(total > 0, (times - model.pair_discounts[np.minimum(times, 3)] + taken * alone) / known, alone)
    return np.log10(together), seen


def score(documents: DataFrame, model: Model, text: str = "text", leave_out: tuple[str, ...] = ()) -> DataFrame:
    """Adds to each row (``document``) the model's log10 probability of the whole text and counts.

    ``n_tokens`` includes the end mark; ``n_known`` tokens were seen in
    fitting. ``base_score`` is the score of single words with 0.1 added to
    every count. The perplexity is ``10 ** (-score / n_tokens)``. A model
    fitted on no text knows a single outcome, so every score is 0.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        files, names = sent.value.open(), ["n_tokens", "n_known", "base_score", "score"]
        floor = np.log10(sent.value.tokens + 0.1 * (sent.value.vocabulary + 1))

        def flush(held):
            first, second, sizes = (np.concatenate(x) for x in zip(*held))
            logs, seen = _token_scores(sent.value, files, first, second)
            at = np.cumsum(sizes) - sizes
            return sizes, np.add.reduceat((seen > 0).astype(np.int64), at), np.add.reduceat(np.log10(seen + 0.1) - floor, at), np.add.reduceat(logs, at)
        for texts in batches:
            done, held, n = [], [], 0
            for found in words(texts, WHITE_SPACE):
                held.append(_pairs(found))
                n += len(held[-1][0])
                if n > STEP_WORDS:
                    done.append(flush(held))
                    held, n = [], 0
            if held:
                done.append(flush(held))
            columns = [np.concatenate(x) for x in zip(*done)] if done else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)] * 2
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], names)
    found = F.arrow_udf(scores, "n_tokens bigint, n_known bigint, base_score double, score double")(F.col(text))
    return documents.select(as_document(documents, leave_out), found.alias("found")).select("document", "found.*")
