"""Message templates: what log lines have in common once their variable words are left out."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROWS = "logger string, words array<string>, lines long, first long, last long"


class Templates:
    """Templates of messages with equally many words; a word of None stands for any word.

    No two of them agree in more than half of their words. Merging two leaves
    fewer fixed words, so it never makes a template agree with a third one
    more than before, and one pass over the messages is enough.
    """

    def __init__(self):
        self.rows: list[list] = []  # words, lines, first, last
        self.at: dict[tuple[int, str], set[int]] = defaultdict(set)

    def add(self, words: list[str | None], lines: int, first: int | None, last: int | None) -> None:
        """Merges a message, or a template of some, into the template most like it, or keeps it as a new one.

        Of two rows that agree in more than half of the words, any half of the
        places holds one where they agree: only the rarest half is looked up.
        """
        fixed = [(i, word) for i, word in enumerate(words) if word is not None]
        rarest = sorted((self.at.get(place, ()) for place in fixed), key=len)[:(len(words) + 1) // 2]
        alike = {k: sum(k in self.at.get(place, ()) for place in fixed) for k in set().union(*rarest)}
        best = max(alike, key=lambda k: (alike[k], -k), default=None)
        if best is None or 2 * alike[best] <= len(words):
            for place in fixed:
                self.at[place].add(len(self.rows))
            self.rows.append([list(words), lines, first, last])
            return
        row = self.rows[best]
        for i, word in enumerate(row[0]):
            if word is not None and word != words[i]:
                self.at[i, word].discard(best)
                row[0][i] = None
        row[1] += lines
        row[2] = min((t for t in (row[2], first) if t is not None), default=None)
        row[3] = max((t for t in (row[3], last) if t is not None), default=None)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Templates of rows sorted by logger and number of words; holds those of one logger and number at a time."""
    kind, found, schema = None, Templates(), None

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, (kind[0], *row))) for row in found.rows], schema)
    for batch in batches:
        schema = batch.schema
        for logger, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if (logger, len(row[0])) != kind:
                if kind:
                    yield out()
                kind, found = (logger, len(row[0])), Templates()
            found.add(*row)
    if kind:
        yield out()


def message_templates(messages: DataFrame) -> DataFrame:
    """Templates of log messages (``logger``, ``message``, ``ts``) with their lines, first and last times.

    Lines of one template have the same logger and number of words and agree
    in more than half of the words; ``<*>`` stands where they differ. Equal
    messages are counted together first, so each belongs to one template. Each
    task then reduces its messages to templates, and only those are brought
    together per logger and number of words. Rows are sorted in full before
    each step, so a task that is run again gives the same templates.
    """
    words, order = F.filter(F.split("message", " "), lambda w: w != ""), ["logger", F.size("words"), "words"]
    distinct = messages.groupBy("logger", words.alias("words")).agg(
        F.count(F.lit(1)).alias("lines"), F.min(F.unix_micros("ts")).alias("first"), F.max(F.unix_micros("ts")).alias("last"))
    parts = distinct.sortWithinPartitions(*order).mapInArrow(_merge, _ROWS)
    whole = parts.repartition("logger", F.size("words")).sortWithinPartitions(*order, "lines", "first", "last").mapInArrow(_merge, _ROWS)
    return whole.select("logger", F.array_join("words", " ", "<*>").alias("template"), "lines",
                        F.timestamp_micros("first").alias("first_seen"), F.timestamp_micros("last").alias("last_seen"))
