"""Finds and masks personal data with rules and a skip-chain conditional random field.

Rules find well-formed e-mail addresses, IP addresses, card numbers and phone
numbers. Weaker mentions (a number with the form of one of these, a name that
an address starts with) are decided by a random field over all mentions of a
document: neighbours share a potential, and so does each mention with the
previous one that reads alike, however far back it stands. Loopy message
passing settles the labels, so a repeated number gets one label throughout.
What a mention's form and its neighbour's label say is learned from all
mentions of the whole corpus, with or without a rule-found one beside them; a
weak mention that reads like a rule-found one of its document counts as that.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillage.llm.storage import as_document, saved

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)  # the label of a mention that is no personal data
FORMS = 24  # 0: part of an address; otherwise the number of digits, at most 23

ADDRESS_SIGNS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A digit before would have been part of the same run, so these start each run of digits once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"[0-9](?:[ ().-]{0,3}[0-9]){6,}+")
NAME = re.compile(r"[A-Za-z0-9._%+-]{5,}")
NOT_DIGITS = str.maketrans("", "", " ().-+")

EVIDENCE = 4.0  # log odds that a mention the rules refuse is none
LIKENESS = 4.0  # log odds that mentions which read alike have the same label
ROUNDS = 10  # of message passing
STEP_MENTIONS = 1 << 16  # labelled at a time, or one document's

MENTIONS = "array<struct<start: int, end: int, kind: int, form: int, alike: int, counts_as: int>>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def well_formed(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything the rules accept, sorted; kinds may overlap."""
    found, after = [], 0
    at = text.find("@")
    while at >= 0:
        before = text[after:at]
        name = len(before) - len(before.rstrip(ADDRESS_SIGNS))
        domain = DOMAIN.match(text, at + 1) if name else None
        if domain:
            found.append((at - name, 0, domain.end()))
        after = domain.end() if domain else at + 1
        at = text.find("@", after)
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].translate(NOT_DIGITS)
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(m[0].translate(NOT_DIGITS)) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def mentions(text: str) -> list[dict]:
    """All mentions in reading order.

    ``alike`` is the number of the last earlier one that reads alike, or -1;
    ``counts_as`` is the kind of a rule-found one that reads alike, or ``NONE``.
    """
    found, covered = [], np.zeros(len(text) + 1, bool)
    names = set()
    for start, kind, end in well_formed(text):
        covered[start:end] = True
        part = text[start:end]
        if kind == 0:
            names.add(part[:part.index("@")].lower())
            found.append((start, end, kind, 0, part[:part.index("@")].lower()))
        else:
            digits = "".join(filter("0123456789".__contains__, part))
            found.append((start, end, kind, min(len(digits), FORMS - 1), part if kind == 1 else digits[-10:]))
    ruled = {key: kind for _, _, kind, _, key in found}
    for m in NUMBER.finditer(text):
        if not covered[m.start():m.end()].any():
            digits = m[0].translate(NOT_DIGITS)
            found.append((m.start(), m.end(), NONE, min(len(digits), FORMS - 1), digits[-10:]))
    if names:
        for m in NAME.finditer(text):
            if m[0].lower() in names and not m[0].isalpha() and not covered[m.start():m.end()].any():
                found.append((m.start(), m.end(), NONE, 0, m[0].lower()))
    seen: dict[str, int] = {}
    out = []
    for i, (start, end, kind, form, key) in enumerate(sorted(found)):
        out.append({"start": start, "end": end, "kind": kind, "form": form, "alike": seen.get(key, -1),
                    "counts_as": ruled.get(key, NONE) if kind == NONE else kind})
        seen[key] = i
    return out


def _mentions(texts: pa.Array) -> pa.Array:
    fields = [(name, pa.int32()) for name in ("start", "end", "kind", "form", "alike", "counts_as")]
    return pa.array((mentions(t.as_py() or "") for t in texts), pa.list_(pa.struct(fields)))


def _log_shares(counts: np.ndarray) -> np.ndarray:
    return np.log((counts + 1) / (counts + 1).sum(-1, keepdims=True))


def settle(kind, form, links, by_form, by_neighbour) -> np.ndarray:
    """The likeliest label of each mention after loopy message passing.

    ``links`` has rows (earlier, later, 1 if they read alike else 0).
    """
    own = by_form[form].copy()
    own[kind == NONE, :NONE] -= EVIDENCE
    own[kind != NONE] = -50.0
    own[np.flatnonzero(kind != NONE), kind[kind != NONE]] = 0.0
    if len(links):
        source = np.concatenate([links[:, 0], links[:, 1]])
        target = np.concatenate([links[:, 1], links[:, 0]])
        alike = np.tile(links[:, 2] == 1, 2)
        onward = np.arange(len(source)) < len(links)
        shared = [(np.flatnonzero(alike), np.exp(np.eye(NONE + 1) * LIKENESS)),
                  (np.flatnonzero(~alike & onward), np.exp(by_neighbour)),
                  (np.flatnonzero(~alike & ~onward), np.exp(by_neighbour.T))]
        back = np.roll(np.arange(len(source)), len(links))
        sent = np.zeros((len(source), NONE + 1))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, sent)
            out = belief[source] - sent[back]
            out = np.exp(out - out.max(1, keepdims=True))
            for at, weights in shared:
                out[at] = np.log(out[at] @ weights)
            sent = (sent + out - np.logaddexp.reduce(out, axis=1)[:, None]) / 2
        np.add.at(own, target, sent)
    return np.where(kind != NONE, kind, own.argmax(1))


def _labels(by_form: np.ndarray, by_neighbour: np.ndarray):
    def labels(found: pa.Array) -> pa.Array:
        """The label of each mention, for many documents at once."""
        if len(found) > 1 and len(found.flatten()) > STEP_MENTIONS:
            half = len(found) // 2
            return pa.concat_arrays([labels(found[:half]), labels(found[half:])])
        sizes = np.array([len(x) if x.is_valid else 0 for x in found], np.int64)
        first = np.concatenate([[0], np.cumsum(sizes)])
        flat = found.flatten()
        kind, form, alike = (flat.field(x).to_numpy(zero_copy_only=False) for x in ("kind", "form", "alike"))
        own = np.repeat(first[:-1], sizes)
        at = np.arange(len(kind))
        again, next_to = at[alike >= 0], at[at > own]
        links = np.concatenate([np.stack([own[again] + alike[again], again, np.ones_like(again)], 1),
                                np.stack([next_to - 1, next_to, np.zeros_like(next_to)], 1)])
        return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(settle(kind, form, links, by_form, by_neighbour), pa.int32()))
    return labels


def _judged(documents: DataFrame, text: str, leave_out: tuple[str, ...]):
    """The rows (``document``) with their ``mentions``, and the function that labels these."""
    found = saved(documents.select(as_document(documents, leave_out),
                                   F.arrow_udf(_mentions, MENTIONS)(F.col(text)).alias("mentions")), "mentions")
    by_form, by_neighbour = np.zeros((FORMS, NONE + 1)), np.zeros((NONE + 1, NONE + 1))
    pairs = F.transform("mentions", lambda m, i: F.struct(
        m["form"].alias("form"), m["counts_as"].alias("kind"), F.when(i > 0, F.get("mentions", i - 1)["counts_as"]).alias("before")))
    for form, kind, before, n in found.select(F.inline(pairs)).groupBy("form", "kind", "before").count().collect():
        by_form[form, kind] += n
        if before is not None:
            by_neighbour[before, kind] += n
    return found, _labels(_log_shares(by_form), _log_shares(by_neighbour) - _log_shares(by_neighbour.sum(0)))


def find_personal_data(documents: DataFrame, text: str = "text", leave_out: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``spans`` to each row (``document``): what is personal data in the whole text.

    A span has ``start``, ``kind`` (a number into ``KINDS``), ``end`` (in
    characters, exclusive) and ``by_rule``; spans are sorted and those of
    different kinds may overlap. Spans found by rule are always kept; the
    random field adds others. Null and empty texts have none; repeated rows
    are judged like any others.
    """
    found, labels = _judged(documents, text, leave_out)
    spans = F.zip_with("mentions", "labels", lambda m, k: F.struct(
        m["start"].alias("start"), k.alias("kind"), m["end"].alias("end"), (m["kind"] == k).alias("by_rule")))
    return found.withColumn("labels", F.arrow_udf(labels, "array<int>")("mentions")).select(
        "document", F.sort_array(F.filter(spans, lambda s: s["kind"] != NONE)).alias("spans"))


def _masked(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    if text is None or not spans:
        return text
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind].upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    def mask(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([_masked(t.as_py(), [(s["start"], s["kind"], s["end"]) for s in own.as_py() or ()])
                         for t, own in zip(texts, found)], pa.string())
    return F.arrow_udf(mask, "string")(text, spans)


def mask_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """The input rows with the personal data in ``text`` replaced by its kind, as :func:`masked` does.

    Mentions are judged and replaced in one step, so each task needs one Python worker.
    """
    found, labels = _judged(documents, text, ())

    def mask(texts: pa.Array, mentioned: pa.Array) -> pa.Array:
        kinds = labels(mentioned)
        return pa.array([_masked(t.as_py(), sorted((m["start"], k, m["end"]) for m, k in zip(own.as_py() or (), of.as_py()) if k != NONE))
                         for t, own, of in zip(texts, mentioned, kinds)], pa.string())
    new = F.arrow_udf(mask, "string")(F.col(f"document.`{text}`"), F.col("mentions"))
    return found.select(*[new.alias(c) if c == text else F.col(f"document.`{c}`") for c in documents.columns])
