"""SimHash near-duplicate groups, found with a generalised pigeonhole filter.

Fingerprints are cut into parts of correlated bits. If two fingerprints differ
in at most d bits and the parts' thresholds add up to d - parts + 1, they are
within the threshold in at least one part. A dynamic program spreads the
thresholds so that the expected work is least: more parts with threshold 0 for
small corpora, fewer and wider parts that are probed with changed bits for
large ones. Fingerprints that meet in a part are checked over all bits.
"""

from __future__ import annotations

from itertools import accumulate
from math import ceil, comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillage.llm.storage import as_document, saved
from sillage.llm.words import buffers

SAMPLE = 4000  # fingerprints that the plan's cost estimate looks at; results do not depend on it
BLOCK = 4096  # fingerprints compared in one task step; larger blocks are cut into pairs of tiles
BROADCAST_ROWS = 1_000_000  # row numbers sent to every executor at most (some 30 MB)
ROW_COST, PAIR_COST = 1.5e-6, 3e-9  # seconds to shuffle a probe and to compare two fingerprints


def fingerprint(text: bytes, shingle: int) -> int:
    """64 bits, each set if set in over half of the hashes of all ``shingle``-word runs (repeats count)."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda a, n: a + n + 1))
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, ends[min(shingle, len(words)) - 1:])], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(shingle: int):
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        offsets, body = buffers(texts)
        return pa.array([fingerprint(body[a:b].tobytes(), shingle) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64())
    return of


def _grouped_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Cuts the 64 bits into equal parts, each bit beside those it varies with most."""
    varying = np.nan_to_num(np.abs(np.corrcoef(bits.T + np.random.default_rng(0).normal(0, 1e-6, bits.T.shape))))
    left, out = list(range(64)), []
    for size in [len(x) for x in np.array_split(np.arange(64), parts)]:
        part = [left.pop(int(np.argmax(varying[np.ix_(left, left)].sum(1))))]
        while len(part) < size:
            part.append(left.pop(int(np.argmax(varying[np.ix_(part, left)].sum(0)))))
        out.append(sorted(part))
    return out


def plan_parts(sample: np.ndarray, total: int, distance: int) -> list[tuple[list[int], int]]:
    """Parts (bit numbers) and thresholds with the least expected work for ``total`` fingerprints.

    Any plan finds the same links; a threshold of t is met by changing up to
    ceil(t / 2) bits on both sides.
    """
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    pairs = sample[:1000, None] ^ sample[None, :1000]
    upper = pairs[np.triu_indices(len(pairs), 1)]
    best: tuple[float, list] = (float("inf"), [])
    for parts in range(1, distance + 2):
        groups = _grouped_bits(bits, parts) if len(sample) > 1 else [x.tolist() for x in np.array_split(np.arange(64), parts)]

        def cost(group: list[int], t: int) -> float:
            if t < 0:
                return 0.0
            apart = np.bitwise_count(upper & np.uint64(sum(1 << b for b in group)))
            seen = np.count_nonzero(apart <= 2 * ceil(t / 2)) / max(len(apart), 1)
            even = sum(comb(len(group), k) for k in range(2 * ceil(t / 2) + 1)) / 2 ** len(group)
            rows = sum(comb(len(group), k) for k in range(ceil(t / 2) + 1))
            return total * rows * ROW_COST + total * total / 2 * max(seen, even) * PAIR_COST

        # least[s]: cheapest thresholds of the groups so far that add up to s
        least = {0: (0.0, [])}
        for group in groups:
            options = [(t, cost(group, t)) for t in range(-1, distance + 1)]
            new: dict[int, tuple[float, list]] = {}
            for s, (so_far, chosen) in least.items():
                for t, more in options:
                    if s + t not in new or so_far + more < new[s + t][0]:
                        new[s + t] = so_far + more, [*chosen, (group, t)]
            least = new
        best = min(best, least[distance - parts + 1], key=lambda x: x[0])
    return [(group, t) for group, t in best[1] if t >= 0]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _probes(part: int, group: list[int], threshold: int):
    """Keys under which a fingerprint is filed for one part: its bits there, and these with few changed."""
    changes = [0]
    for _ in range(ceil(threshold / 2)):
        changes = sorted({c ^ (1 << b) for c in changes for b in group} | set(changes))
    own = F.col("print").bitwiseAND(F.lit(_signed(sum(1 << b for b in group))))
    if changes == [0]:
        return F.array(F.struct(F.lit(part).alias("part"), own.alias("key")))
    return F.transform(F.array(*[F.lit(_signed(c)) for c in changes]),
                       lambda c: F.struct(F.lit(part).alias("part"), own.bitwiseXOR(c).alias("key")))


def _forest(distance: int):
    @F.arrow_udf("array<struct<a: bigint, b: bigint>>")
    def links(blocks: pa.Array) -> pa.Array:
        """Links that connect all fingerprints of a block that chains of close pairs connect."""
        out = []
        for block in blocks:
            left, own = np.unique(block.values.to_numpy(zero_copy_only=False)).view(np.uint64), []
            if len(left) <= 512 and np.count_nonzero(np.bitwise_count(left[:, None] ^ left) <= distance) == len(left):
                left = left[:0]
            while len(left) > 1:
                reached, left = [left[0]], left[1:]
                while reached and len(left):
                    x = reached.pop()
                    near = np.bitwise_count(left ^ x) <= distance
                    if near.any():
                        own += [{"a": a, "b": int(x.view(np.int64))} for a in left[near].view(np.int64).tolist()]
                        reached += list(left[near])
                        left = left[~near]
            out.append(own)
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))
    return links


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between distinct values of ``print`` at most ``distance`` bits apart.

    Not every close pair is listed, but any two that chains of close pairs
    connect are connected by the links.
    """
    total = prints.count()
    share = min(1.0, SAMPLE / max(total, 1))
    seen = prints.where(F.pmod(F.xxhash64("print"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).limit(2 * SAMPLE).collect()
    plan = plan_parts(np.array([r[0] for r in seen], np.int64).view(np.uint64), total, distance)
    filed = prints.select("print", F.inline(F.concat(*[_probes(i, *part) for i, part in enumerate(plan)])))
    sizes = filed.groupBy("part", "key").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.greatest(F.ceil(F.col("n") * 2 / BLOCK), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("print"), tiles).cast("int")
    meets = F.when(tiles == 1, F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0), tiles - 1), lambda j: j != own),
                    lambda j: F.struct(F.least(own, j).alias("i"), F.greatest(own, j).alias("j"))))
    blocks = (filed.join(sizes, ["part", "key"]).select("part", "key", "print", F.inline(meets))
              .groupBy("part", "key", "i", "j").agg(F.collect_list("print").alias("prints")))
    return blocks.select(F.inline(_forest(distance)("prints"))).distinct()


def connected(links: DataFrame) -> DataFrame:
    """The smallest value connected with each linked value, as (node, root).

    Alternates between linking every node's larger neighbours and its smaller
    ones to the smallest, so paths shorten by half or more each time; every
    round is written, so none is computed twice.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v"), "links")
    mark = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == tuple(state):
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        mark = tuple(state)
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(small.union(least).distinct(), "links")


def _marked(documents: DataFrame, text: str, doc_id: str, shingle: int, leave_out: tuple[str, ...]) -> DataFrame:
    """Each row as ``document`` with its ``id``, a distinct number ``row`` and its fingerprint ``print``."""
    return saved(documents.select(as_document(documents, leave_out), F.col(doc_id).alias("id"),
                                  F.monotonically_increasing_id().alias("row"),
                                  _fingerprints(shingle)(F.col(text)).alias("print")), "fingerprints")


def _placed(found: DataFrame, distance: int) -> DataFrame:
    """Each fingerprint's group (``root``), and ``first``: the least (no id, id, row) among its own rows."""
    nodes = saved(found.groupBy("print").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row")).alias("first")),
                  "distinct_fingerprints")
    roots = connected(close_pairs(nodes.select("print"), distance))
    return nodes.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))


def near_duplicates(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 4,
                    distance: int = 4, leave_out: tuple[str, ...] = ()) -> DataFrame:
    """Groups documents whose fingerprints chains of links connect.

    Words are separated by white space, A-Z lower-cased. Two fingerprints link
    at ``distance`` differing bits or fewer; texts without words (and null)
    have fingerprint 0 and link like any other. Returns one row per input row,
    repeated rows included: ``document`` (without ``leave_out``), ``row`` (a
    distinct number), ``print`` (the fingerprint as a signed integer), ``root``
    (the group's smallest fingerprint, which no other group has) and
    ``component_id``, the smallest id in the group (null if it has none).
    """
    found = _marked(documents, text, doc_id, shingle, leave_out)
    placed = _placed(found, distance)
    groups = placed.groupBy("root").agg(F.min("first")["id"].alias("component_id"))
    return (found.join(placed.join(groups, "root").select("print", "root", "component_id"), "print")
            .select("document", "row", "print", "root", "component_id"))


def one_of_each(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 4,
                distance: int = 4) -> DataFrame:
    """The input rows, one of each near-duplicate group: the smallest id, and of its rows the first read.

    Ids may be missing or repeated: groups are told apart by their fingerprints.
    Which rows go is found from numbers alone; the texts take part in no join
    unless more than ``BROADCAST_ROWS`` rows go.
    """
    found = _marked(documents, text, doc_id, shingle, ())
    kept = _placed(found, distance).groupBy("root").agg(F.min("first")["row"].alias("row"))
    spare = saved(found.select("row").join(kept, "row", "left_anti"), "spare_rows")
    few = spare.count() <= BROADCAST_ROWS
    return found.join(F.broadcast(spare) if few else spare, "row", "left_anti").select("document.*")
