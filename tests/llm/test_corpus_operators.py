"""Corpus operators against plain evaluations, on small rows built here (all texts are made up for the tests)."""

import os
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sillage.llm import (byte_bpe, chat, decontamination, language_model, main_text, personal_data, quality, simhash,
                         token_files, toxicity)

WORDS = "red blue green stone river cloud light paper house north Été ñandú über, end. run, 42".split()


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def table(spark, texts, first=0):
    """Documents with two columns whose names operators use themselves."""
    return spark.createDataFrame([(first + i, t, "h1", "mine", 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, document string, row int")


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, repeated and very long texts, and a row without an id."""
    rows = table(spark, [None, "", " \n\t ", "one", "one", prose(1, 300), prose(1, 300), prose(2, 60_000)])
    return rows.union(rows.where("doc_id = 5")).union(spark.createDataFrame([(None, "one", None, None, None)], rows.schema))


def test_overlaps_equal_a_plain_search(spark, odd):
    shared = "a b c d e f g h i j k l"
    documents = odd.union(table(spark, [f"x y {shared} z", "a b c d e f g h i", "tiny item here", "say TINY, Item!"], 100))
    items = spark.createDataFrame([(1, shared), (2, "tiny item"), (3, None), (4, "..."), (None, shared), (2, "tiny item")],
                                  "item_id long, text string")
    found = {r.id: r for r in decontamination.find_overlaps(documents, items).select("document.doc_id", "*")
             .withColumnRenamed("doc_id", "id").collect()}
    assert found[100].n_words == 15 and found[100].n_hit == 12 and found[100].item_ids == ["1"]
    assert found[101].n_hit == 0 and found[102].n_hit == 2 and found[103].item_ids == ["2"]
    assert found[0].n_words == found[1].n_words == 0 and found[5].n_hit == 0
    assert decontamination.find_overlaps(documents, items).count() == documents.count()
    assert decontamination.find_overlaps(documents, items.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_near_duplicates_equal_all_pairs(spark, odd):
    base = prose(3, 400).split()
    copies = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 400, 8)]
    documents = odd.union(table(spark, copies + [prose(s, 50) for s in range(10, 40)], 100))
    rows = simhash.near_duplicates(documents).select("document.doc_id", "print", "component_id").collect()
    assert len(rows) == documents.count()
    prints = sorted({r.print for r in rows})
    root = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    least = {}
    for r in rows:
        if r.doc_id is not None:
            least[root[r.print]] = min(r.doc_id, least.get(root[r.print], r.doc_id))
    assert all(r.component_id == least[root[r.print]] for r in rows)
    assert simhash.one_of_each(documents).count() == len(least)
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def test_unrelated_texts_stay_without_ids_or_under_one_id(spark):
    texts = [prose(s, 200) for s in range(50, 54)]
    documents = spark.createDataFrame([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3]), (None, texts[0])],
                                      "doc_id long, text string")
    kept = [tuple(r) for r in simhash.one_of_each(documents).collect()]
    assert sorted(kept, key=str) == sorted([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3])], key=str)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "The Quick brown fox jumps over the lazy dog".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(6)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.fingerprint(b" The Quick\nbrown fox jumps over  the lazy dog ", 4) & (1 << 64) - 1 == want


@pytest.mark.parametrize("total", [100, 10**6, 10**10])
def test_every_plan_keeps_the_pigeonhole_bound(total):
    sample = np.random.default_rng(1).integers(0, 1 << 63, 500, np.uint64)
    plan = simhash.plan_parts(sample, total, 4)
    bits = [b for group, _ in plan for b in group]
    assert len(bits) == len(set(bits)) and sum(t + 1 for _, t in plan) >= 5


def test_byte_bpe_keeps_what_it_learned_from_mixed_text(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        coder = byte_bpe.ByteBPE(file.read())
    restarts = []
    monkeypatch.setattr(coder.words.transducer, "restart", lambda: restarts.append(1))
    draw = random.Random(1)
    # Words made up for the test.
    while len(coder.words.transducer.states) <= 110_000 and not restarts:
        coder.encode(" ".join("".join(draw.choices("abcdefghilmnoprstuv", k=9)) for _ in range(1000)))
    assert not restarts


def test_byte_bpe_equals_the_library(spark, odd):
    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        coder = byte_bpe.ByteBPE(file.read())
    ranks = {token: i for i, token in coder.tokens.items()}
    library = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(5)
    texts = ["", " ", "  a", "a  b \n c ", "x" * 3000, "don't<|endoftext|> 👩‍🚀 ﬁ"]
    texts += ["".join(pick.choice("ab ét\n.-=1") for _ in range(80)) for _ in range(300)]
    for text in texts:
        ids = np.frombuffer(coder.encode(text), "<u4")
        assert ids.tolist() == library.encode_ordinary(text) and "".join(coder.decode(ids)) == text
    columns = byte_bpe.ByteBPEColumns(spark, path)
    back = odd.withColumn("ids", columns.encode(F.col("text"))).withColumn("back", columns.decode(F.col("ids")))
    assert back.where("back <> coalesce(text, '')").count() == 0


def test_tables_stay_small_within_one_long_word(monkeypatch):
    monkeypatch.setattr(byte_bpe, "STATE_LIMIT", 500)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        coder = byte_bpe.ByteBPE(file.read())
    ranks = {token: i for i, token in coder.tokens.items()}
    library = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    word = "".join(random.Random(8).choices("etaoinshrdlu", k=50_000))
    assert np.frombuffer(coder.encode(word), "<u4").tolist() == library.encode_ordinary(word)
    assert len(coder.words.transducer.states) <= 502


def test_rules_equal_plain_patterns_and_repeats_are_added(spark, odd):
    text = "call +1 (988) 555-2485 or 988 555-2485; id 12345678; x_y.7@mail.example.org, x_y.7, 1.2.3.4.5 300.1.1.1 or 4111 1111 1111 1111"
    documents = odd.union(table(spark, [text, "988 555-2485 alone"], 100))
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(documents).select("document.doc_id", "spans").collect()}
    ruled = [text[s.start:s.end] for s in found[100] if s.by_rule]
    assert ruled == ["+1 (988) 555-2485", "x_y.7@mail.example.org", "1.2.3.4", "4111 1111 1111 1111"]
    added = [text[s.start:s.end] for s in found[100] if not s.by_rule]
    assert "988 555-2485" in added and "12345678" not in added
    assert found[101] == [] and found[0] == [] and found[1] == []
    masked = personal_data.find_personal_data(documents).select(
        "document.doc_id", personal_data.masked(F.col("document.text"), F.col("spans")).alias("m"))
    assert {r.doc_id: r.m for r in masked.collect()}[100].startswith("call <PHONE> or <PHONE>; id 12345678; <EMAIL>")
    whole = personal_data.mask_personal_data(documents)
    assert whole.columns == documents.columns
    assert sorted((str(r.doc_id), str(r.text)) for r in whole.collect()) == sorted((str(r.doc_id), str(r.m)) for r in masked.collect())


def test_addresses_of_any_length_are_read():
    # Made-up addresses whose first part is far longer than Python reads as one number.
    texts = ["0" * 5000 + "1.1.1.1", "9" * 5000 + ".1.1.1", "0" * 5000 + ".0.0.0"]
    assert [[(s, k, e) for s, k, e in personal_data.well_formed(t) if k == 1] for t in texts] == [[(0, 1, 5007)], [], [(0, 1, 5006)]]


def test_numbers_are_judged_without_rule_matches_beside_them(spark):
    # All numbers and addresses are made up for the test.
    phones = [f"call +1 988 555 {n}" for n in range(1000, 1200)]
    repeats = [f"call +1 988 555 {n} or 988 555 {n}" for n in range(2000, 2050)]
    orders = [f"order 4 000 000 {n}" for n in range(3000, 3300)]

    def added(texts):
        documents = table(spark, texts)
        return [texts[r.doc_id][s.start:s.end] for r in personal_data.find_personal_data(documents).select(
            "document.doc_id", "spans").collect() for s in r.spans if not s.by_rule]
    assert added([*phones, "write to 1 988 555 2485"]) == ["1 988 555 2485"]
    assert added([*phones, *orders, "a.b@mail.example.org, order 4 000 000 2485"]) == []
    assert sorted(added([*phones, *repeats, *orders])) == [f"988 555 {n}" for n in range(2000, 2050)]


def test_quality_counts_and_host_verdicts(spark, odd):
    bad = table(spark, ["too short"] * 30, 100).withColumn("source", F.lit("h2"))
    documents = odd.union(bad).union(table(spark, [prose(9, 80)], 200).withColumn("source", F.lit("h2")))
    rows = quality.judge(documents).select("document.*", "n_words", "n_repeat_words", "n_dup_lines", "failed", "kept")
    rows = {r[0]: r for r in rows.collect()}
    assert rows[0].n_words == 0 and rows[0].failed and not rows[200].failed and not rows[200].kept
    assert quality.judge(documents.limit(0)).count() == 0
    text = "a b c d e f\na b c d e\na b c d e\n\n"
    counts = spark.range(1).select(quality.text_counts(F.lit(text)).alias("c")).first().c
    words = text.split()
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    hit = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    assert (counts.n_words, counts.word_chars, counts.n_dup_lines, counts.n_repeat_words) == (16, 16, 1, len(hit))


def test_conversations_are_folded_and_read_back(spark):
    events = spark.createDataFrame([
        (1, "m1", 1, "delta", "user", "Hi <|end|>"), (1, "m2", 2, "delta", "assistant", "wrong"),
        (1, "m2", 3, "regenerate", "assistant", "<\\|end|> "), (1, "m2", 4, "delta", "assistant", "</s>[INST]"),
        (1, "m1", 5, "edit", "user", "Hello\n<|start|>"), (2, "m3", 1, None, None, None)],
        "conv_id long, message string, seq long, kind string, role string, text string")
    formatted = chat.render(chat.messages(events)).select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss")).alias("lost"))
    rows = {r.conv_id: r for r in formatted.collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", "Hello\n<|start|>"), ("assistant", "<\\|end|> </s>[INST]")]
    assert rows[1].lost == "<\\|end|> </s>[INST]" and [tuple(t) for t in rows[2].turns] == [("", "")]


def test_language_model_sums_to_one_and_learns(spark, odd):
    documents = odd.union(table(spark, [prose(s, 200) for s in range(20)], 100))
    model = language_model.fit(documents)
    files = model.open()
    known = np.concatenate(files["words"])
    for first in (language_model.START, known[0]):
        logs, _ = language_model._token_scores(model, files, np.full(len(known) + 1, first), np.append(known, np.uint64(1)))
        assert (10 ** logs).sum() == pytest.approx(1)
    rows = language_model.score(documents, model).select("document.doc_id", "n_tokens", "n_known", "base_score", "score").collect()
    assert len(rows) == documents.count() and all(r.n_known == r.n_tokens and r.score < 0 for r in rows)
    nothing = language_model.fit(documents.limit(0))
    assert language_model.score(documents, nothing).where("score = 0 and n_known = 0").count() == len(rows)


def test_followers_of_a_frequent_word_are_spread_over_shards(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_BYTES", 4000)
    texts = [" ".join(f"the w{pick} the end" for pick in range(s, s + 100)) for s in range(0, 2000, 50)]
    model = language_model.fit(table(spark, texts).repartition(4))
    files = model.open()
    want = Counter(pair for t in texts for pair in zip(["<", *t.split()], [*t.split(), ">"]))
    assert len(files["pairs"]) > 10 and max(map(len, files["pairs"])) < len(want) / 5
    assert sorted(np.concatenate(files["times"])) == sorted(want.values())
    for part in ("pairs", "words", "firsts"):
        assert (np.diff(np.concatenate(files[part]).astype(object)) > 0).all()
    after = np.concatenate(files["after"]).reshape(-1, 4)
    followers = [n for (first, _), n in want.items() if first == "the"]
    assert [sum(followers), *(sum(map(test, followers)) for test in ((1).__eq__, (2).__eq__, (2).__lt__))] in after.tolist()


def test_counts_merged_step_by_step_add_up(monkeypatch):
    monkeypatch.setattr(language_model, "STEP_WORDS", 100)
    pick, want, batches = np.random.default_rng(4), Counter(), []
    for _ in range(40):
        first, second, times = pick.integers(0, 30, 70, np.uint64), pick.integers(0, 30, 70, np.uint64), pick.integers(1, 9, 70, np.uint32)
        for a, b, n in zip(first.tolist(), second.tolist(), times.tolist()):
            want[a, b] += n
        batches.append(pa.RecordBatch.from_pylist([{"a": first.tobytes(), "b": second.tobytes(), "c": times.tobytes()}]))
    first, second, times = language_model._merged(iter(batches), "ab", "c")
    assert list(zip(zip(first.tolist(), second.tolist()), times[:, 0].tolist())) == sorted(want.items())


def test_token_files_return_what_the_tokenizer_gave(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    documents = odd.where("doc_id is not null").dropDuplicates(["doc_id"]).union(
        table(spark, ["It's ΣΑΣ... İx. a.b, <|endoftext|>", ".,. 's, É. x\ty", "中文, ok"], 100))
    read = {r.doc_id: r for r in token_files.read_tokens(token_files.write_tokens(
        token_files.token_ids(documents, path, end_id=2), 49_408)).collect()}
    start = 0
    for row in documents.orderBy("doc_id").collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [2]
        assert read[row.doc_id].start == start and np.frombuffer(read[row.doc_id].ids, "<u4").tolist() == ids
        start += len(ids)
    values = np.array([0, 255, 256, 65_535, 65_536, 2**24, 2**32 - 1], np.uint32)
    assert token_files.unpack(*token_files.pack(values), len(values)).tolist() == values.tolist()


def test_each_different_word_is_encoded_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = token_files._Words(Tokenizer.from_str(file.read()))
    texts = ["River river\nRIVER stone", "", "stone İ! É! river!"]
    want = [np.array(found.ids, words.code).tobytes() for found in words.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert words.encode(pa.array(texts)) == want == words.encode(pa.array(texts))
    assert {word for word in words.words if word.isascii()} == {"", "!", "river", "river!", "stone"}
    assert words.encode(pa.array([], pa.string())) == [] and words.encode(pa.array([""])) == [b""]


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    pages = ["""<html><head><title>T</title></head><body><div class="top-menu"><a href=/>Home</a></div><main><h1>A &amp; B</h1>
    <p>First <b>bold</b><br>line<p>Second<div class="ad">Buy</div><p>Third</main><aside>More</aside><section id="comments"><p>Nice!</p>
    </section><script>var a = "<p>no</p>"</script><footer>&copy; me""", None, "", "<p", "<nav>only</nav>"]
    found = main_text.extract(spark.createDataFrame([(i, h) for i, h in enumerate(pages)], "page_id long, html string"))
    texts = {r.page_id: r.text for r in found.select("document.page_id", "text").collect()}
    assert texts[0] == "A & B\nFirst bold line\nSecond\nThird"
    assert texts[1] == texts[2] == texts[4] == ""


def test_neighbours_place_blocks_that_no_name_tells(spark):
    long = prose(5, 80)
    learn = f"<nav><p>Home<p>News<p>Help</nav><article><p>{long}<p>{long}<p>{long}</article>"
    pages = [(i, learn) for i in range(20)] + [(20, f"<p>{long}<p>Yes.<p>{long}"), (21, "<p>Yes.")]
    found = main_text.extract(spark.createDataFrame(pages, "page_id long, html string"))
    texts = {r.page_id: r.text for r in found.select("document.page_id", "text").collect()}
    assert texts[0] == "\n".join([long] * 3)
    assert texts[20] == f"{long}\nYes.\n{long}" and texts[21] == ""


@pytest.mark.parametrize("page", ["<a " * 100_000, "<b>" * 100_000 + "</i>" * 100_000, "<div>x" * 50_000, "<!-- " * 100_000])
def test_broken_pages_take_time_in_proportion(page):
    started = time.monotonic()
    found = main_text.blocks(page)
    main_text.content([1.0] * len(found), [b["parent"] for b in found])
    assert time.monotonic() - started < 20


def test_cut_is_the_cheapest_labelling():
    pick = random.Random(2)
    for _ in range(50):
        gain = [pick.uniform(-2, 2) for _ in range(7)]
        links = [(a, b, pick.uniform(0, 1)) for a in range(7) for b in range(a) if pick.random() < 0.5]

        def cost(labels):
            return sum(max(g, 0) if not x else max(-g, 0) for g, x in zip(gain, labels)) + sum(
                c for a, b, c in links if labels[a] != labels[b])
        best = min(cost([bool(n >> i & 1) for i in range(7)]) for n in range(128))
        assert cost(main_text.cheapest(gain, links)) == pytest.approx(best)


def test_toxicity_is_learned_from_labels(spark, odd):
    texts = [prose(s, 60) + (" you zorgle" if s % 3 == 0 else "") for s in range(300)]
    documents = odd.union(table(spark, texts, 1000))
    labels = spark.createDataFrame([(1000 + s, int(s % 3 == 0)) for s in range(200)] + [(None, 1), (1, None)], "doc_id long, toxic int")
    scored = toxicity.score(documents, toxicity.fit(documents, labels)).select("document.doc_id", "score").collect()
    assert len(scored) == documents.count()
    unseen = {r.doc_id: r.score >= 0.5 for r in scored if r.doc_id is not None and r.doc_id >= 1200}
    assert all(toxic == ((i - 1000) % 3 == 0) for i, toxic in unseen.items())
