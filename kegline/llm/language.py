"""Identify languages by fusing evidence with Bayes' rule.

Three kinds of evidence are combined: how likely the text's letter triples
are in each language, the language that the markup declares, and where the
page comes from.  Hosts get a prior of their own from the languages found on
them; a host with few pages leans on its domain, that on its address suffix
and that on the whole collection.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kegline.llm.texts import batches_of, broadcast_if_small, keyed_texts, map_texts
from kegline.session import stored

_CODES = 1 << 16
_HIDDEN = re.compile(rb"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[#a-z0-9]+;", re.DOTALL | re.IGNORECASE)


def letter_codes(text: bytes) -> np.ndarray:
    """A 16-bit code for every triple of bytes, upper-case letters of ASCII as lower-case ones."""
    b = np.frombuffer(text.lower(), np.uint8).astype(np.uint32)
    return ((b[:-2] * 40503 + b[1:-1] * 1327 + b[2:] * 31) ^ (b[1:-1] << 7)) & (_CODES - 1) if len(b) > 2 else b[:0]


@dataclass
class LetterModel:
    """Log likelihood of each code in each language, ``(codes, languages)``."""

    languages: list[str]
    table: np.ndarray


def train_letters(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LetterModel:
    """Count letter triples per language over all documents that name one.

    The driver receives one count per code and language, whatever the
    number of documents.
    """
    texts = docs.where(docs[lang_col].isNotNull())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches_of(batches):
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if lang not in seen:
                    seen[lang] = np.zeros(_CODES, np.int64)
                seen[lang] += np.bincount(letter_codes(text), minlength=_CODES)
        for lang, counts in seen.items():
            code = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(code), pa.string()), pa.array(code, pa.int32()),
                                              pa.array(counts[code], pa.int64())], ["lang", "code", "n"])

    rows = (keyed_texts(texts, lang_col, text_col, binary=True).mapInArrow(count, "lang string, code int, n long")
            .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    table = np.full((_CODES, len(languages)), 0.5)
    table[rows["code"], [languages.index(x) for x in rows["lang"]]] += rows["n"].to_numpy()
    return LetterModel(languages, np.log(table / table.sum(0)).astype(np.float32))


def text_evidence(pages: DataFrame, model: LetterModel, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, text_share): how well each language explains the visible text.

    Triples overlap and repeat, so they are not independent; their log
    likelihoods are averaged and count as those of at most 60 triples.
    """
    def describe(texts: list[bytes]) -> list[list]:
        shares = []
        for text in texts:
            codes = letter_codes(_HIDDEN.sub(b" ", text) if b"<" in text else text)
            total = model.table[codes].sum(0, dtype=np.float64) * min(1.0, 60 / max(len(codes), 1))
            share = np.exp(total - total.max(initial=0.0))
            shares.append((share / share.sum()).tolist() if len(share) else [])
        return [shares]

    return map_texts(pages, id_col, text_col, [T.StructField("text_share", T.ArrayType(T.DoubleType(), False))], describe, binary=True)


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)", 1))


def _level_sums(shares: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Per host the summed shares and the pages of the whole collection and of each level of ``keys``, widest first."""
    counts = shares.groupBy(*keys).agg(*(F.sum(F.col("text_share")[i]).alias(f"_{i}") for i in range(n)), F.count(F.lit(1)).alias("_n"))
    found = counts.select(*keys)
    for depth in range(len(keys), -1, -1):
        level = keys[depth:]
        sums = counts.groupBy(*level).agg(F.struct(
            F.array(*(F.sum(f"_{i}") for i in range(n))).alias("sums"), F.sum("_n").alias("n")).alias(f"level{depth}"))
        found = found.join(sums, level) if level else found.join(F.broadcast(sums), F.lit(True))  # one row
    return found.select(*keys, F.array(*(f"level{d}" for d in range(len(keys), -1, -1))).alias("levels"))


def _prior(n: int, strength: float) -> Column:
    """The mean share of each language among the other pages of a page's host, every level smoothed by the one above it."""
    def narrower(above: Column, level: Column) -> Column:
        return F.transform(above, lambda p, i: (F.greatest(level["sums"][i] - F.col("text_share")[i], F.lit(0.0)) + strength * p)
                           / (level["n"] - 1 + strength))
    return F.aggregate("levels", F.array(*([F.lit(1.0 / n)] * n)), narrower)


def identify_language(pages: DataFrame, model: LetterModel, id_col: str = "page_id", text_col: str = "html",
                      url_col: str = "url", trust: float = 0.85, strength: float = 8.0) -> DataFrame:
    """(doc_id, host, declared, text_lang, lang, probability) of every row.

    ``trust`` is how often a declared language is right; ``strength`` is how
    many other pages a host needs to weigh as much as its domain.  A page's own
    text counts once, as it is left out of the priors of its host.  Rows
    without any evidence get the collection's commonest language.  Repeated
    rows count as often as they occur.  Without a language to choose from,
    ``lang`` and ``probability`` are null.
    """
    html, url = F.coalesce(pages[text_col], F.lit("")), F.coalesce(pages[url_col], F.lit(""))
    declared = F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*?[\s\"'/:]lang\s*=\s*[\"']?([a-z]{2,3})", 1))
    host = host_of(url)
    rows = pages.select(F.struct(pages[id_col].alias("id"), declared.alias("declared"), host.alias("host"),
                                 F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
                                 F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix")).alias("_page"), html.alias("_html"))
    shares = stored(text_evidence(rows, model, "_page", "_html").select("doc_id.*", "text_share"), "text-shares")
    n = len(model.languages)
    names = F.array(*map(F.lit, model.languages)).cast("array<string>")
    if not n:
        return shares.select(F.col("id").alias("doc_id"), "host", "declared", F.lit(None).cast("string").alias("text_lang"),
                             F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"))
    levels = stored(_level_sums(shares, ["host", "domain", "suffix"], n), "host-levels")
    wrong = (1 - trust) / max(n - 1, 1)
    said = F.when(F.array_contains(names, F.col("declared")), F.transform(names, lambda x: F.when(
        x == F.col("declared"), F.lit(trust)).otherwise(F.lit(wrong)))).otherwise(F.transform(names, lambda x: F.lit(1.0)))
    fused = F.transform(F.arrays_zip("text_share", "prior", said.alias("said")),
                        lambda x: x["text_share"] * x["prior"] * x["said"])
    best = F.array_max("fused")
    return (shares.join(broadcast_if_small(levels), ["host", "domain", "suffix"])
            .withColumn("prior", _prior(n, strength)).withColumn("fused", fused)
            .select(F.col("id").alias("doc_id"), "host", "declared",
                    F.element_at(names, F.array_position("text_share", F.array_max("text_share")).cast("int")).alias("text_lang"),
                    F.element_at(names, F.array_position("fused", best).cast("int")).alias("lang"),
                    (best / F.aggregate("fused", F.lit(0.0), lambda a, x: a + x)).alias("probability")))
