"""Ranked search against plain scoring of every document (all texts are made up for the tests)."""

import math
import random
import re
from collections import Counter

import pytest

from sillage.llm import lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def ranked(documents, items, most):
    found = [(i, terms(t)) for i, t in documents]
    total, lengths = sum(1 for _, own in found if own), sum(sum(own.values()) for _, own in found)
    held = Counter(t for _, own in found for t in own)
    for item, wanted in ((i, terms(t)) for i, t in items):
        scores = []
        for doc_id, own in found:
            norm = 100 - 25 + 25 * sum(own.values()) * total // max(lengths, 1)
            score = sum(n * math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * norm))
                        for t, n in wanted.items() if t in own)
            scores += [(-score, doc_id is None, doc_id or 0, doc_id)] if score else []
        yield from ((item, rank, doc_id, -score) for rank, (score, *_, doc_id) in enumerate(sorted(scores)[:most], 1))


@pytest.mark.parametrize("small", [False, True])
def test_ranks_equal_plain_scores(spark, monkeypatch, small):
    if small:  # several scans, and candidates thrown out along the way
        monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 60)
        monkeypatch.setattr(lexical_search, "HELD", 0)
    pick = random.Random(3)
    words = "red Blue blue-green, ÉTÉ été a ab b.a 7 77 x_y   end.".split(" ")
    texts = [" ".join(pick.choices(words, k=pick.randrange(1, 40))) for _ in range(300)]
    documents = [*enumerate(texts), (1, texts[1]), (None, texts[2]), (400, None), (401, ""), (402, "..."), (403, "red " * 60_000)]
    items = [(1, "blue Blue été"), (2, "ab a 77"), (3, None), (4, "--"), (5, "absent"), (None, "x y"), (2, "green end"), (6, "red")]
    found = lexical_search.search(
        spark.createDataFrame([(*d, "own") for d in documents], "doc_id long, text string, item string").repartition(3),
        spark.createDataFrame([(str(i) if i else None, t) for i, t in items], "item_id string, text string"), most=7)
    want = ranked(documents, [(str(i) if i else None, t) for i, t in items], 7)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_empty_tables_give_nothing(spark):
    documents = spark.createDataFrame([(1, "red")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red")], "item_id long, text string")
    assert lexical_search.search(documents.limit(0), items).count() == lexical_search.search(documents, items.limit(0)).count() == 0
    assert lexical_search.search(documents, items).count() == 1
