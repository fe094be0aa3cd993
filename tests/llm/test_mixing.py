"""Mixing sources by weight (all texts are made up for the tests)."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sillage.llm import mixing, queries

SCHEMA = "doc_id long, source string, text string, row int, size string"


@pytest.fixture(scope="module")
def documents(spark):
    sizes = {"big": [7, 400, 3, 5000, 60] * 4, "mid": [300] * 10, "tiny": [9, 2], None: [40, 1]}
    rows = [(i, source, " ".join(f"{source}-{j}-{k}" for k in range(n))) for source, own in sizes.items() for i, (j, n) in
            enumerate(enumerate(own))]
    rows += [(90, "tiny", None), (91, "tiny", " \n"), (92, "void", ""), (93, "mid", " twice\tthe  same "), (93, "mid", " twice\tthe  same ")]
    return spark.createDataFrame([(*r, 1, "own") for r in rows], SCHEMA)


def test_shares_stop_at_three_times_a_source():
    assert mixing.targets([100, 100, 100], [5, 2, 1], 3) == [187.5, 75.0, 37.5]
    assert mixing.targets([10, 1000, 0, 500], [5, 2, 1, 5], 3) == pytest.approx([30, 1480 * 2 / 7, 0, 1480 * 5 / 7])
    assert mixing.targets([1, 1000], [1000, 1], 3) == [3, 998]
    assert mixing.targets([], [], 3) == mixing.targets([], [1], 3) == []


def test_sources_meet_their_targets_and_documents_their_limit(documents):
    mix = mixing.mix_sources(documents, (5, 2, 1), block=16, shard_slots=8, leave_out=("text",))
    pieces = mix.pieces.toPandas()
    rows = mix.documents.select("document.source", "row", F.col("size"), "source_size", "target").toPandas()
    rows = rows.merge(pieces.groupby("row")["words"].sum().rename("taken"), "left", on="row").fillna({"taken": 0, "source": "none"})
    assert len(rows) == documents.count()
    assert (rows.taken <= 3 * rows["size"]).all()
    for _, own in rows.groupby("source"):
        assert own["size"].sum() == own.source_size.iloc[0] and own.taken.sum() == round(own.target.iloc[0])
    texts = {r.shard * 8 + r.slot: r.text.split(" ") for r in mix.texts().collect()}
    assert sorted(texts) == list(range(len(texts)))
    assert Counter(map(len, texts.values()))[16] > 0.9 * len(texts)
    assert Counter(w for t in texts.values() for w in t).most_common(1)[0][1] <= 6  # the repeated row's words, twice three times
    together = [{w.split("-")[0] for w in t} for t in texts.values()]
    assert all(len(names - {"twice", "the", "same", "mid"}) <= 1 for names in together)


def test_the_same_rows_give_the_same_mix(documents):
    def taken(rows):
        mix = mixing.mix_sources(rows, (5, 2, 1), block=16, texts=False)
        return sorted(map(tuple, mix.documents.join(mix.pieces, "row").groupBy("document.doc_id", "document.source")
                          .agg(F.sum("words")).collect()), key=str)
    assert taken(documents) == taken(documents.orderBy(F.col("text").desc()).repartition(5))
    assert taken(documents.limit(0)) == []


def test_shards_draw_what_the_sources_have():
    total = np.array([1000, 37, 0, 5, 400_000])
    found = list(mixing.shard_counts(set(range(500)), total, 1000, 7))
    assert sum(own for _, own, _ in found).tolist() == total.tolist()
    assert all(own.sum() == 1000 for _, own, _ in found[:-1])
    again = dict((shard, own.tolist()) for shard, own, _ in mixing.shard_counts({3, 77}, total, 1000, 7))
    assert again == {shard: own.tolist() for shard, own, _ in found if shard in (3, 77)}


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permutations_reach_every_place_once(size):
    at, sizes = np.arange(size), np.full(size, size)
    found = [mixing.permuted(at, sizes, np.full(size, key, np.uint64)).tolist() for key in (1, 2)]
    assert sorted(found[0]) == sorted(found[1]) == at.tolist() and (size < 16 or found[0] != found[1])


def test_the_query_counts_words_of_the_texts_it_mixes(spark, tmp_path, monkeypatch):
    rows = [(i, "a" if i % 3 else "b", " \t".join(f"w{i}-{n}" for n in range(40 + i))) for i in range(12)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    mixes, mix_sources = [], mixing.mix_sources
    monkeypatch.setattr(mixing, "mix_sources", lambda *a, **b: mixes.append(mix_sources(*a, **b)) or mixes[-1])
    taken = sum(r.taken for r in queries.source_mix(spark, str(tmp_path)).collect())
    assert "text" in mixes[0].pieces.columns
    assert taken == sum(len(r.text.split(" ")) for r in mixes[0].texts().collect()) == sum(len(text.split()) for _, _, text in rows)
