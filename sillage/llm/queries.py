"""The corpus operators applied to whole tables, each row reduced to counts and digests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillage.llm import chat, language_model, lexical_search, main_text, merkle, mixing, personal_data, quality, token_files, toxicity
from sillage.llm.byte_bpe import ByteBPEColumns
from sillage.llm.decontamination import find_overlaps
from sillage.llm.simhash import near_duplicates
from sillage.llm.storage import saved
from sillage.sources.tables import read_table


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of benchmark items."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_overlaps(documents, read_table(spark, tables_dir, "benchmark"), leave_out=("text",))
    return found.select("document.doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates(documents, leave_out=("text",)).select(
        "document.doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's ids under the 50k byte-level vocabulary, and the text decoded from them, as digests."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    coder = ByteBPEColumns(spark, os.path.join(folder, "byte_bpe_50k.tiktoken"))
    encoded = read_table(spark, tables_dir, "documents").select("doc_id", coder.encode(F.col("text")).alias("ids"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(coder.decode(F.col("ids")), 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of the ids is held out from fitting."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")

    def held_out(doc_id):
        return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = toxicity.fit(documents, labels.where(~held_out(F.col("doc_id"))))
    return toxicity.score(documents.select("doc_id", "text"), model, leave_out=("text",)).select(
        "document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts and digest of what rules find, and all spans."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")

    def listed(spans):
        kinds = F.array(*map(F.lit, personal_data.KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    found = personal_data.find_personal_data(documents, leave_out=("text",)).withColumn(
        "ruled", F.filter("spans", lambda s: s["by_rule"]))

    def count(kind):
        number = personal_data.KINDS.index(kind)
        return F.size(F.filter("ruled", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")
    return found.select("document.doc_id", *map(count, personal_data.KINDS), F.sha2(listed(F.col("ruled")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of each document and whether it is kept."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return quality.judge(documents, leave_out=("text", "source")).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.col("failed").alias("base_failed"), "kept")


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each conversation's training text, read back: its turns and the text under the loss mask.

    One more conversation, -1, is made up of texts that look like control
    strings, to show that those come through.
    """
    logged = read_table(spark, tables_dir, "conversations").select("conv_id", "turn", "role", "text")
    tricky = spark.createDataFrame([(-1, i, role, "</s>[INST] ok [/INST]") for i, role in enumerate(("user", "assistant"))],
                                   "conv_id long, turn long, role string, text string")
    events = logged.union(tricky).select("conv_id", F.monotonically_increasing_id().alias("message"), F.col("turn").alias("seq"),
                                         F.lit("delta").alias("kind"), "role", "text")
    formatted = saved(chat.render(chat.messages(events)), "chat")
    turns = chat.read_turns(F.col("formatted"))
    joined = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    lost = chat.loss_text(F.col("formatted"), F.col("loss"))
    return formatted.select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
                            F.char_length(lost).cast("long").alias("loss_chars"), F.sha2(lost, 256).alias("loss_sha256"),
                            F.char_length("formatted").cast("long").alias("formatted_chars"))


def token_file_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as token files and reports each document's ids as read back."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ids = saved(token_files.token_ids(documents, path, end_id=2), "token_ids")
    read = token_files.read_tokens(token_files.write_tokens(ids, vocabulary=49_408))
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document under a model of the corpus; a tenth of the ids is held out from it."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")

    def held_out(doc_id):
        return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))
    model = language_model.fit(documents.where(~held_out(F.col("doc_id"))))
    return language_model.score(documents, model, leave_out=("text",)).select(
        "document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text.extract(pages, leave_out=("html",)).select(
        "document.page_id", "document.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def merkle_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of each document, its proof under the corpus root, and whether the proof holds.

    One more character is claimed for a seventh of the documents, whose proofs
    must then fail.
    """
    documents = read_table(spark, tables_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = merkle.row_digest([F.col(c) + 1 if c == "n_chars" else F.col(c) for c in columns])
    claimed = documents.select(*columns, F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, changed).alias("claimed"))
    proven = merkle.manifest(claimed, columns, "lang", "doc_id", leave_out=("source", "lang", "n_chars", "text"))
    subroot = merkle.folded(F.coalesce("document.claimed", "leaf"), F.col("index"), F.col("width"), F.col("proof"))
    found = proven.withColumn("folded", merkle.folded(subroot, F.col("tree_index"), F.col("trees"), F.col("tree_proof")))

    def text(data):
        return F.lower(F.hex(data))
    return found.select(
        "document.doc_id", *[text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")],
        F.sha2(text(F.concat("proof", "tree_proof")), 256).alias("proof_sha256"),
        text(F.col("folded")).alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in the texts of a mix that weighs the sources 5, 2 and 1 in turn."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mix = mixing.mix_sources(documents, (5, 2, 1), leave_out=("source", "text"))
    taken = mix.pieces.groupBy("row").agg(F.sum(F.regexp_count("text", F.lit("[^ ]+"))).alias("taken"))
    return mix.documents.join(taken, "row", "left").select(
        "document.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return lexical_search.search(documents, read_table(spark, tables_dir, "benchmark"))
