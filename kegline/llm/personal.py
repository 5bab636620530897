"""Find and redact personal data with a skip-chain conditional random field.

Plain patterns find e-mail addresses, network addresses, payment cards and
phone numbers.  They miss what is written in another way: a phone number
without its country code, two card numbers in a row.  So every mention that
could be personal data becomes a node of a random field with one label per
kind and one for none.  Neighbouring mentions share a potential, and all
mentions of the same number or address, however it is punctuated, are linked
to one node of its own.  Mentions found by a pattern keep their label, and
loopy message passing carries it to every other mention of the same number,
however many there are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kegline.llm.spans import SPANS, as_rows
from kegline.llm.texts import batches_of, keyed_texts, map_texts

KINDS = ["email", "ip", "card", "phone"]
LABELS = ["none", *KINDS]
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a number does; looking further would take long on a very long one.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
# Groups of digits joined by a space, slash, dots, hyphens or brackets; they can hold several numbers.
_JOINED = re.compile(r"(?<![0-9A-Za-z])(?:\+\x20?)?\(?[0-9]++(?![A-Za-z])"
                     r"(?:(?:[\x20/]|[.-]+|[\x20.-]?\(|\)[\x20.-]?)[0-9]++(?![A-Za-z]))*+")
_GROUP = re.compile(r"(?:\+\x20?)?\(?([0-9]+)")
# Ten digits grouped like a phone number, with or without a country code.
_TEN = re.compile(r"(?:\+[0-9]{1,3}[\x20.-]?)?\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9A-Za-z])")
_COUNTRY = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}")
# An address with its "@" or dots as they are, spaced, in brackets or as words.
_DOT = r"(?:\.|\x20dot\x20|\x20?[\[({<]\x20?(?:dot|\.)\x20?[\])}>]\x20?)"
_AT = r"(?:\x20?@\x20?|\x20at\x20|\x20?[\[({<]\x20?(?:at|@)\x20?[\])}>]\x20?)"
_ADDRESS = re.compile(rf"(?<![A-Za-z0-9._%+-])([A-Za-z0-9._%+-]++(?:{_DOT}[A-Za-z0-9._%+-]++){{0,3}})({_AT})"
                      rf"([A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++)", re.IGNORECASE | re.ASCII)
_BRACKETED_AT = re.compile(r"[\[({<]\x20?at\x20?[\])}>]", re.IGNORECASE)
_DOTS = re.compile(_DOT, re.IGNORECASE)
_MIN_DIGITS = 7
_ADDRESS_SHAPE = "@"
# Patterns miss some personal data, so this share of the mentions that they
# don't label may be of any kind.
_MISSED = 0.3
# Log potential between a mention and the node of its number at most; more than
# the other numbers around all its mentions can say against a label.
_MOST_SAME = 12.0
# Messages count as settled below this change.  From the given round on each
# step is smaller, so that messages settle that would swing forever.
_SETTLED, _SLOWER_FROM = 1e-3, 60


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, each found from its "@" outwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        while start > done and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        if domain and start < at:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what the plain patterns find, by kind, then start."""
    found = [("email", *s) for s in _emails(text)]
    if not _DIGITS.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(
        len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15]
    return found


@dataclass(frozen=True)
class Mention:
    start: int
    end: int
    shape: str  # its punctuation and number of digits; punctuation doesn't matter for a card
    key: str  # equal for mentions of the same number
    label: int  # of the pattern span that it lies in, 0 if in none


def _known_numbers(text: str, spans: list[tuple[str, int, int]]) -> dict[str, str]:
    """The number that each way to write a card or phone number of the pattern spans stands for, in digits only."""
    known = {}
    for kind, start, end in spans:
        if kind == "card":
            digits = "".join(_DIGITS.findall(text[start:end]))
            known[digits] = digits
        elif kind == "phone":
            ten = _TEN.match(text, start, end)  # the span can go on into a next number
            digits = "".join(_DIGITS.findall(ten[0] if ten else text[start:end]))
            code = _COUNTRY.match(digits)[0]
            number = digits[len(code):].lstrip("0")
            if len(number) >= _MIN_DIGITS:
                known |= {before + number: number for before in ("", "0", "1", "8", code, code + "0", "00" + code, "011" + code)}
    return known


def _groups_of_number(text: str, groups: list[re.Match], i: int, after_cut: bool, known: dict[str, str]) -> int:
    """How many groups from ``i`` on are a known number, a card or ten digits like a phone number; 0 if none.

    Some windows of a long row of numbers look like a card by chance, so a
    card must begin or end where the row or its grouping does.
    """
    digits, found, card, long_groups = "", 0, 0, True
    for j in range(i, len(groups)):
        if not known and not long_groups:
            break
        digits += groups[j][1]
        if len(digits) > 19:
            break
        if digits in known:
            found = j + 1 - i
        if not card and long_groups and len(digits) >= 16 and digits[0] in "23456" and passes_luhn(digits) and (
                after_cut or len(groups[i - 1][1]) != len(groups[i][1])
                or j + 1 == len(groups) or len(groups[j + 1][1]) != len(groups[j][1])):
            card = j + 1 - i
        long_groups = long_groups and len(groups[j][1]) >= 4
    if found or card:
        return found or card
    ten = _TEN.match(text, groups[i].start())
    return sum(g.end() <= ten.end() for g in groups[i:i + 11]) if ten else 0


def _numbers(text: str, known: dict[str, str]) -> Iterator[tuple[int, int, str]]:
    """(start, end, digits) of the numbers in a text, however they are grouped."""
    for row in _JOINED.finditer(text):
        if row.end() - row.start() < _MIN_DIGITS:
            continue
        groups = list(_GROUP.finditer(text, *row.span()))
        cuts, i = {0, len(groups)}, 0
        while i < len(groups):
            n = _groups_of_number(text, groups, i, i in cuts, known)
            if n:
                cuts |= {i, i + n}
            elif i and max(len(groups[i - 1][1]), len(groups[i][1])) >= _MIN_DIGITS and " " in text[groups[i - 1].end():groups[i].start() + 1]:
                cuts.add(i)  # a long group after a space is a number of its own
            i += n or 1
        ends = sorted(cuts)
        for a, b in zip(ends, ends[1:]):
            digits = "".join(g[1] for g in groups[a:b])
            if len(digits) >= _MIN_DIGITS:
                yield groups[a].start(), groups[b - 1].end(), digits


def _addresses(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, str]]:
    """(start, end, address) of e-mail addresses, however their signs are written.

    A spaced "at" or "@" without brackets has other uses, so it only counts in
    an address that the text also holds in its usual form.
    """
    if "@" not in text and not _BRACKETED_AT.search(text):
        return
    known = {text[s:e].lower() for kind, s, e in spans if kind == "email"}
    for m in _ADDRESS.finditer(text):
        address = "@".join(_DOTS.sub(".", part) for part in m.group(1, 3)).lower()
        if address in known or m[2] == "@" or m[2].strip()[0] in "[({<":
            yield *m.span(), address


def mentions(text: str, spans: list[tuple[str, int, int]]) -> list[Mention]:
    """The nodes of one document's random field, by start."""
    found, held, k = [], sorted((s, e, kind) for kind, s, e in spans), 0
    reach: list[tuple[int, int, str]] = []
    known = _known_numbers(text, spans)
    nodes = [(s, e, "", address) for s, e, address in _addresses(text, spans)]
    if _DIGITS.search(text):
        nodes = sorted([*nodes, *((s, e, digits, "") for s, e, digits in _numbers(text, known))], key=lambda n: (n[0], -n[1]))
    done = 0
    for start, end, digits, address in nodes:
        if digits and start < done:
            continue  # part of an address
        while k < len(held) and held[k][0] < end:
            reach.append(held[k])
            k += 1
        reach = [s for s in reach if s[1] > start]
        label = LABELS.index(reach[0][2]) if reach else 0
        if address:
            done = end
            found.append(Mention(start, end, _ADDRESS_SHAPE, address, label))
            continue
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            shape = f"{len(digits)}l"
        else:
            shape = f"{min(len(digits), 20)}" + "".join(sorted(set(re.sub(r"[0-9]", "", text[start:end]))))
        key = text[start:end] if label == LABELS.index("ip") else known.get(digits, digits[-10:] if len(digits) <= 15 else digits)
        found.append(Mention(start, end, shape, key, label))
    return found


def known_labels(nodes: list[Mention]) -> list[int]:
    """The label of each mention of one document: of its own pattern span, or else
    of another mention of the same number, or 0."""
    known = {m.key: m.label for m in nodes if m.label}
    return [m.label or known.get(m.key, 0) for m in nodes]


@dataclass
class FieldWeights:
    """Log potentials: of a label for each shape, of neighbours' labels, and of
    a mention having the label of its number rather than another one."""

    shapes: dict[str, np.ndarray]
    neighbours: np.ndarray
    same: float


def _with_missed(shares: np.ndarray) -> np.ndarray:
    """Log shares of the labels, with part of those without a kind spread over all kinds."""
    missed = _MISSED * shares[0]
    return np.log(shares + np.array([-missed] + [missed / len(KINDS)] * len(KINDS)) + 1e-9)


def train_field(docs: DataFrame, text_col: str = "text") -> FieldWeights:
    """Learn the potentials from all documents, with the patterns' spans as labels.

    Each potential is fitted on its own to the counts of its piece of the
    field (piecewise training).  The counts are summed by Spark; the shapes
    are few, as they hold only a capped length and kinds of punctuation.
    """
    schema = "piece string, a string, label int, n long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches_of(batches):
            for text in batch.column(1).to_pylist():
                nodes, last = mentions(text, pattern_spans(text)), {}
                labels = known_labels(nodes)
                for i, node in enumerate(nodes):
                    seen["shape", node.shape, labels[i]] += 1
                    if i:
                        seen["next", str(labels[i - 1]), labels[i]] += 1
                    if node.label:  # one that patterns miss says nothing about agreement
                        if node.key in last:
                            seen["same", "", int(last[node.key] == node.label)] += 1
                        last[node.key] = node.label
        rows = [(*k, n) for k, n in seen.items()]
        yield pa.RecordBatch.from_pydict({c: [r[i] for r in rows] for i, c in enumerate(("piece", "a", "label", "n"))},
                                         schema=pa.schema([("piece", pa.string()), ("a", pa.string()), ("label", pa.int32()), ("n", pa.int64())]))

    counts = (keyed_texts(docs, text_col, text_col).select(F.lit(0), "text").mapInArrow(count, schema)
              .groupBy("piece", "a", "label").agg(F.sum("n").alias("n")).collect())
    shapes: dict[str, np.ndarray] = {}
    # Before any count, two mentions of one number are taken to agree.
    neighbours, same = np.ones((len(LABELS), len(LABELS))), np.array([1e-3, 20.0])
    for r in counts:
        if r.piece == "shape":
            shapes.setdefault(r.a, np.full(len(LABELS), 0.1))[r.label] += r.n
        elif r.piece == "next":
            neighbours[int(r.a), r.label] += r.n
        else:
            same[r.label] += r.n
    joint = neighbours / neighbours.sum()
    return FieldWeights({k: _with_missed(v / v.sum()) for k, v in shapes.items()},
                        np.clip(np.log(joint / np.outer(joint.sum(1), joint.sum(0))), -1, 1),
                        float(np.clip(np.log(same[1] / same[0]), 0, _MOST_SAME)))


def infer_labels(docs: list[list[Mention]], weights: FieldWeights, rounds: int | None = None) -> list[np.ndarray]:
    """Marginal label probabilities of every document's mentions, by loopy message passing.

    All documents are solved at once as one graph without edges between
    them.  A mention is linked to the next one and, if its number occurs
    again, to a node that all mentions of the number share.  Their shapes
    and neighbours together weigh as much as one's, as repeating a number
    proves nothing new.  Messages pass until they settle, or for ``rounds``.
    """
    nodes = [m for d in docs for m in d]
    if not nodes:
        return [np.zeros((0, len(LABELS))) for _ in docs]
    unknown = _with_missed(np.eye(len(LABELS))[0])
    edges, times, at = [], [], 0
    shared: dict[tuple[int, str], int] = {}
    for d in docs:
        repeats = Counter(m.key for m in d)
        for i, m in enumerate(d, at):
            times.append(repeats[m.key])
            if i > at:
                edges.append((i - 1, i, 0, max(times[-2:])))
            if repeats[m.key] > 1:
                edges.append((i, shared.setdefault((at, m.key), len(nodes) + len(shared)), 1, 1))
        at += len(d)
    local, clamped = np.array([weights.shapes.get(m.shape, unknown) for m in nodes]) / np.array(times)[:, None], np.array([m.label for m in nodes])
    is_address, email = np.array([m.shape == _ADDRESS_SHAPE for m in nodes]), LABELS.index("email")
    local[~is_address, email] = -30.0
    local[np.ix_(is_address, [i for i in range(1, len(LABELS)) if i != email])] = -30.0
    local[clamped > 0] = -30.0
    local[clamped > 0, clamped[clamped > 0]] = 0.0
    local = np.concatenate([local, np.zeros((len(shared), len(LABELS)))])
    if edges:
        a, b, skip, share_of = np.array(edges).T
        potential = np.stack([weights.neighbours, weights.same * np.eye(len(LABELS))])[skip] / share_of[:, None, None]
        source, target = np.append(a, b), np.append(b, a)
        table = np.concatenate([potential, potential.transpose(0, 2, 1)])
        message, back = np.zeros((len(source), len(LABELS))), np.roll(np.arange(len(source)), len(a))
        done, step, change = 0, 0.5, np.inf
        while change > _SETTLED if rounds is None else done < rounds:
            belief = local.copy()
            np.add.at(belief, target, message)
            sent = belief[source] - message[back]
            sent = np.logaddexp.reduce(sent[:, :, None] + table, axis=1)
            change = step * np.abs(sent - sent.max(1, keepdims=True) - message).max()
            message = (1 - step) * message + step * (sent - sent.max(1, keepdims=True))
            done += 1
            step *= 1 if done < _SLOWER_FROM else 0.9
        np.add.at(local, target, message)
    local = local[:len(nodes)]
    share = np.exp(local - local.max(1, keepdims=True))
    return np.split(share / share.sum(1, keepdims=True), np.cumsum([len(d) for d in docs])[:-1])


def personal_spans(texts: list[str], base: list[list[tuple[str, int, int]]], weights: FieldWeights,
                   threshold: float = 0.75, rounds: int | None = None) -> list[list[tuple[str, int, int]]]:
    """Spans of every text by kind, then start: its pattern spans ``base``, and the
    free mentions whose label has at least ``threshold`` of the probability."""
    found = [list(s) for s in base]
    nodes = [mentions(t, s) for t, s in zip(texts, base, strict=True)]
    open_docs = [i for i, d in enumerate(nodes) if any(m.label == 0 for m in d)]
    for i, shares in zip(open_docs, infer_labels([nodes[i] for i in open_docs], weights, rounds), strict=True):
        for m, share in zip(nodes[i], shares, strict=True):
            if m.label == 0 and share[1:].max() >= threshold:
                found[i].append((KINDS[int(share[1:].argmax())], m.start, m.end))
    return [sorted(s, key=lambda x: (KINDS.index(x[0]), x[1], x[2])) for s in found]


def find_personal_data(docs: DataFrame, weights: FieldWeights, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, base, spans) of every row: the patterns' spans, and these with the
    field's; kind, start and end in code points.  An empty or null text has none."""
    def describe(texts: list[str]) -> list[list]:
        base = [pattern_spans(t) for t in texts]
        return [[as_rows(s) for s in base], [as_rows(s) for s in personal_spans(texts, base, weights)]]

    return map_texts(docs, id_col, text_col, [T.StructField("base", SPANS), T.StructField("spans", SPANS)], describe)


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind, as in ``[EMAIL]``; of overlapping spans the union goes."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact_personal_data(docs: DataFrame, weights: FieldWeights, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in its text column replaced; null texts stay null."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for start in range(0, len(texts), 500):
            part = texts.iloc[start:start + 500].tolist()
            known = [t or "" for t in part]
            spans = personal_spans(known, [pattern_spans(t) for t in known], weights)
            out += [None if t is None else redact(t, s) for t, s in zip(part, spans, strict=True)]
        return pd.Series(out, index=texts.index, dtype=object)

    return docs.withColumn(text_col, clean(docs[text_col]))
