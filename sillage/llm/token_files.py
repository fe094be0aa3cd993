"""Token ids of a corpus in compact binary files, and reading them back.

Ids are replaced by their rank in the corpus, most frequent first, so that
most fit one byte. Ranks are stored with one to four bytes each; their lengths
stand apart from the data, two bits each, so that a table lookup per control
byte decodes four ids at a time. Documents lie in ascending order of their id
over numbered files, which consist of blocks:

    4 x uint32   documents, ids, control bytes, data bytes
    int64[]      document ids (the smallest value stands for null)
    uint32[]     number of ids of each document
    uint8[]      control bytes, uint8[] data bytes
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sillage.llm.storage import file_system, no_cycle_search, saved, write_file
from sillage.session import run_dir

BLOCK_IDS = 1 << 18
NO_ID = np.iinfo(np.int64).min
GROUP_BYTES = 1 << 22  # text whose words are encoded together
WORD_LIMIT = 800_000  # encoded words remembered before the memory starts anew
SIGNS = ",.;:!?#$%&*"  # may end a word without changing how its letters are encoded

# For each control byte, the lengths of its four values.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = values.astype("<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    quads = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    quads[:len(values)] = extra
    control = (quads.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control, values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]


def unpack(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The n values that :func:`pack` was given."""
    lengths = LENGTHS[control].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = data
    return out.view("<u4").reshape(-1)


class _Words:
    """Ids (as bytes) of the stretches between spaces and line ends, each encoded once."""

    def __init__(self, tokenizer: Tokenizer):
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        self.tokenizer, self.code = tokenizer, "H" if _kind(len(vocabulary)) == "<u2" else "I"
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words: dict[str, bytes] = {}

    def learn_cores(self, cores: list[str]) -> None:
        """Encodes plain words in one text, told apart by the tokens that end a word, and all others one by one."""
        plain = [c for c in cores if c.isalpha()]
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, self.code)
        cuts = (np.flatnonzero(self.ends[ids]) + 1).tolist()
        if len(cuts) == len(plain):
            data, size = ids.tobytes(), ids.itemsize
            self.words.update((c, data[a * size:b * size]) for c, a, b in zip(plain, [0, *cuts], cuts))
            cores = [c for c in cores if not c.isalpha()]
        for core, found in zip(cores, self.tokenizer.encode_batch_fast(cores, add_special_tokens=False)):
            self.words[core] = array(self.code, found.ids).tobytes()

    def learn(self, words: list[str]) -> None:
        """Encodes new words; signs after a word's last letter are encoded apart from it."""
        stems = [word.rstrip(SIGNS) for word in words]
        apart = [(word, stem, word[len(stem):]) for word, stem in zip(words, stems) if stem != word and stem[-1:].lower().isalpha()]
        cores = set(words).difference([word for word, _, _ in apart]).union(*[(stem, signs) for _, stem, signs in apart])
        self.learn_cores([core for core in cores if core not in self.words])
        self.words.update([(word, self.words[stem] + self.words[signs]) for word, stem, signs in apart])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text. Case makes no difference, and each different word is looked up once."""
        split = pc.split_pattern(pc.ascii_lower(pc.replace_substring(texts, "\n", " ")), " ")
        numbered = split.flatten().dictionary_encode()
        words, at = numbered.dictionary.to_numpy(zero_copy_only=False).tolist(), numbered.indices.to_numpy()
        if len(self.words) > WORD_LIMIT:
            self.words = {}
        found = [*map(self.words.get, words)]
        if new := [i for i, ids in enumerate(found) if ids is None]:
            self.learn([words[i] for i in new])
            for i in new:
                found[i] = self.words[words[i]]
        ids, size = np.frombuffer(b"".join(found), self.code), np.dtype(self.code).itemsize
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // size
        begins, lengths = (np.cumsum(lengths) - lengths)[at], lengths[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        data = ids[np.repeat(begins - ends[:-1], lengths) + np.arange(ends[-1])].tobytes()
        cuts = (ends[split.offsets.to_numpy()] * size).tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]


def _kind(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


@lru_cache(maxsize=2)
def _words(definition: str) -> _Words:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return _Words(tokenizer)


def token_ids(documents: DataFrame, tokenizer_path: str, end_id: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``ids`` (unsigned 16- or 32-bit, by vocabulary size) of each row, with ``end_id`` last.

    For tokenizers that lower-case, never join text across white space or a
    word and its punctuation, and mark the ends of words. Control strings in
    a text are ordinary text; null text is empty.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(texts: pa.Array) -> pa.Array:
        words, out, texts = _words(definition.value), [], texts.fill_null("")
        end = array(words.code, [end_id]).tobytes()
        groups = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // GROUP_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(texts)]
        for a, b in zip(cuts, cuts[1:]):
            with no_cycle_search():
                out += words.encode(texts[a:b])
        return pa.array([ids + end for ids in out], pa.binary())
    return documents.select(F.col(doc_id).alias("doc_id"), F.arrow_udf(encode, "binary")(F.col(text)).alias("ids"))


def write_tokens(ids: DataFrame, vocabulary: int) -> DataFrame:
    """Writes rows of ``doc_id`` and ``ids`` as token files and returns their list.

    The list has, per file in order, ``file``, ``start`` (ids in earlier files)
    and ``by_rank`` is kept beside the files as a table. Repeated document ids
    keep all their rows, in the order of their ids' bytes.
    """
    kind, folder = _kind(vocabulary), run_dir(ids.sparkSession, "token_files")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for value in batch["ids"]:
                total += np.bincount(np.frombuffer(value.as_buffer(), kind), minlength=vocabulary) if len(value.as_buffer()) > 4 * vocabulary else 0
            short = b"".join(v.as_buffer() for v in batch["ids"] if len(v.as_buffer()) <= 4 * vocabulary)
            total += np.bincount(np.frombuffer(short, kind), minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": used, "n": total[used]})

    used = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    by_rank = np.array([r.id for r in sorted(used, key=lambda r: (-r.n, r.id))], "<u4")
    ranks = np.zeros(vocabulary, "<u4")
    ranks[by_rank] = np.arange(len(by_rank))
    write_file(f"{folder}/by_rank", [by_rank])
    sent = ids.sparkSession.sparkContext.broadcast(ranks)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, name, total = TaskContext.get().partitionId(), f"{folder}/{uuid4().hex}", 0

        def blocks():
            nonlocal total
            for batch in batches:
                sizes = np.array([len(v.as_buffer()) for v in batch["ids"]]) // np.dtype(kind).itemsize
                numbers = batch["doc_id"].fill_null(NO_ID).to_numpy().astype("<i8")
                cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - 1) // BLOCK_IDS)) + 1
                for a, b in zip([0, *cuts], [*cuts, len(sizes)]):
                    plain = np.frombuffer(b"".join(v.as_buffer() for v in batch["ids"][int(a):int(b)]), kind)
                    control, data = pack(sent.value[plain])
                    yield np.array([b - a, len(plain), len(control), len(data)], "<u4")
                    yield from (numbers[a:b], sizes[a:b].astype("<u4"), control, data)
                    total += len(plain)
        write_file(name, blocks())
        yield pa.RecordBatch.from_pydict({"number": [number], "file": [name], "n": [total]})

    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    files = saved(ordered.mapInArrow(write, "number long, file string, n long"), "token_file_list").orderBy("number").collect()
    starts = np.concatenate([[0], np.cumsum([f.n for f in files])]).tolist()
    return ids.sparkSession.createDataFrame([(f.file, s) for f, s in zip(files, starts)], "file string, start long")


def read_tokens(files: DataFrame) -> DataFrame:
    """Reads token files: ``doc_id``, ``start`` (ids of all documents before) and ``ids`` (unsigned 32-bit)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            system, path = file_system(row["file"])
            with system.open_input_stream(path.rsplit("/", 1)[0] + "/by_rank") as source:
                by_rank = np.frombuffer(source.read(), "<u4")
            start = row["start"]
            with system.open_input_stream(path) as source:
                while head := source.read(16):
                    n, n_ids, n_control, n_data = np.frombuffer(head, "<u4").tolist()
                    numbers = np.frombuffer(source.read(8 * n), "<i8")
                    ends = np.cumsum(np.frombuffer(source.read(4 * n), "<u4"), dtype=np.int64)
                    control, data = (np.frombuffer(source.read(size), np.uint8) for size in (n_control, n_data))
                    plain = by_rank[unpack(control, data, n_ids)]
                    begins = np.concatenate([[0], ends[:-1]])
                    yield pa.RecordBatch.from_arrays([
                        pa.array(numbers, mask=numbers == NO_ID), pa.array(start + begins),
                        pa.array([plain[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary())], ["doc_id", "start", "ids"])
                    start += n_ids
    spread = files.repartition(max(files.count(), 1), "file")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")
