"""Quality rules for documents, backed by the record of the host they come from.

A document that breaks a rule is dropped. Rule failures are also counted by
host; a host's failure rate is drawn towards the rate of all hosts, by a beta
prior fitted to how the hosts' rates spread, so a host with few documents is
not judged by chance. All documents of a host that still fails too often are
dropped with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillage.llm.storage import as_document, saved

WINDOW = 5  # words in a passage that counts as repeated
WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def _repeated_words(words: Column) -> Column:
    """Number of words inside passages of WINDOW words that occur at least twice.

    Passages are hashed and sorted, so that equal ones stand side by side.
    """
    runs = F.when(F.size(words) > WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.struct(F.xxhash64(*[F.get(words, i + j) for j in range(WINDOW)]).alias("h"), i.alias("at"))))

    def starts(ordered):
        def repeats(run, i):
            return (F.get(ordered, i - 1)["h"] == run["h"]) | (F.get(ordered, i + 1)["h"] == run["h"])
        return F.sort_array(F.transform(F.filter(ordered, lambda run, i: F.coalesce(repeats(run, i), F.lit(False))),
                                        lambda run: run["at"]))

    def covered(at):
        zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(at, zero, lambda seen, a: F.struct(
            (a + WINDOW).alias("end"), (seen["n"] + a + WINDOW - F.greatest(seen["end"], a)).alias("n")), lambda seen: seen["n"])
    # A value used inside a function of another array is bound by a one-element array first, to be computed once.
    bound = F.transform(F.array(F.sort_array(runs)), lambda ordered: covered(starts(ordered)))
    return F.coalesce(F.get(bound, F.lit(0)), F.lit(0).cast("long"))


def text_counts(text: Column) -> Column:
    """Counts that the rules need, as a struct, from the whole text (null: an empty one).

    ``n_words`` and ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in repeated passages).
    """
    text = F.coalesce(text, F.lit(""))

    def counts(value):
        def of(words, lines):
            return F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
                F.regexp_count(value, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                _repeated_words(words).alias("n_repeat_words"))
        words = F.filter(F.split(value, WHITE_SPACE), lambda w: w != "")
        lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        both = F.array(F.struct(words.alias("words"), lines.alias("lines")))
        return F.get(F.transform(both, lambda b: of(b["words"], b["lines"])), F.lit(0))
    return F.get(F.transform(F.array(text), counts), F.lit(0))


def host_verdicts(judged: DataFrame, limit: float) -> DataFrame:
    """Per ``host``, its shrunken failure rate and whether it exceeds ``limit``.

    The prior's mean is the hosts' mean failure rate and its weight follows
    from their variance beyond what chance explains (method of moments). With
    one host, or none that differs, all hosts are taken to be alike.
    """
    hosts = judged.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("bad"))
    rate = F.col("bad") / F.col("n")
    spread = hosts.agg(F.avg(rate).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("var"),
                       F.avg(1 / F.col("n")).alias("small"))
    chance = F.col("mean") * (1 - F.col("mean"))
    beyond = F.greatest(F.col("var") - chance * F.col("small"), chance * 1e-3)
    prior = spread.select("mean", F.when(chance > 0, F.greatest(chance / beyond - 1, F.lit(1.0))).otherwise(1.0).alias("weight"))
    shrunk = (F.col("bad") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    # The prior is one row.
    return hosts.join(F.broadcast(prior)).select("host", shrunk.alias("host_rate"), (shrunk > limit).alias("host_failed"))


def judge(documents: DataFrame, text: str = "text", host: str = "source", least_words: int = 10,
          most_repeated: int = 20, most_host_failures: float = 0.5, leave_out: tuple[str, ...] = ()) -> DataFrame:
    """Adds the counts, ``failed``, ``host_rate`` and ``kept`` to each row (``document``).

    A text fails with fewer than ``least_words`` words or more than
    ``most_repeated`` percent of its words in repeated passages. Rows without
    a host are judged by their own text alone. Repeated rows count each time.
    """
    counted = documents.select(as_document(documents, leave_out), F.col(host).alias("host"), text_counts(F.col(text)).alias("counts"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    judged = saved(counted.select("document", "host", "counts.*").withColumn("failed", failed), "quality")
    verdicts = host_verdicts(judged, most_host_failures)
    return judged.join(verdicts, "host", "left").select(
        "document", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "failed", "host_rate",
        (~F.col("failed") & ~F.coalesce("host_failed", F.lit(False))).alias("kept"))
