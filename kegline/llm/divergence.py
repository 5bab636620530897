"""Audit how far the word use of every source departs from the others of its language.

Texts are lower-cased, split and counted with Arrow's own functions, inside
the tasks that read them, so only counts are shuffled.  The merged counts are
then dealt to shards of terms.  A shard holds its terms as columns, one place
per source, compares all sources over them at once and keeps only sums per
pair of sources and the most overused terms.

Shares are whole billionths with five added to every count, so a term that a
source never uses still has one.  All arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kegline.llm.texts import batches_of
from kegline.session import stored

# What stands between terms: every ASCII character that is no letter.
_BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
_ADDED = 5
# Numbers that one shard holds, one per term and source.
SHARD_CELLS = 4_000_000


def count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """(lang, source, term, n, n_docs) of a batch of (lang, source, text); also a
    row with a null term for every pair of language and source."""
    groups = pa.table({"lang": batch.column(0), "source": batch.column(1)})
    words = pc.split_pattern_regex(pc.ascii_lower(batch.column(2)), _BETWEEN)
    coded = pc.dictionary_encode(pc.list_flatten(words))
    terms = pa.table({"row": pc.list_parent_indices(words), "term": coded.indices})
    terms = terms.filter(pc.not_equal(coded.dictionary, "").take(coded.indices))
    per_doc = terms.group_by(["row", "term"]).aggregate([([], "count_all")])
    rows = per_doc["row"]
    counted = pa.table({"lang": groups["lang"].take(rows), "source": groups["source"].take(rows),
                        "term": per_doc["term"], "n": per_doc["count_all"]}).group_by(
        ["lang", "source", "term"]).aggregate([("n", "sum"), ("n", "count")])
    present = groups.group_by(["lang", "source"]).aggregate([])
    zeros = pa.array(np.zeros(len(present), np.int64))
    return pa.concat_tables([
        pa.table({"lang": counted["lang"], "source": counted["source"], "term": coded.dictionary.take(counted["term"].combine_chunks()),
                  "n": counted["n_sum"], "n_docs": counted["n_count"]}),
        pa.table({"lang": present["lang"], "source": present["source"], "term": pa.nulls(len(present), pa.string()),
                  "n": zeros, "n_docs": zeros})]).combine_chunks().to_batches()[0]


def billionths(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(1,000,000,000 * count / total) by long division, which never leaves 64 bits."""
    share, left = np.zeros_like(count), count
    for _ in range(3):
        digits, left = np.divmod(left * 1000, total)
        share = share * 1000 + digits
    return share + 1


def compare_shard(lang: str, counts: np.ndarray, totals: np.ndarray, all_total: int, sources: list[str], terms: pa.Array, top: int) -> pa.Table:
    """(lang, source, item, value, is_pair) for one shard of terms.

    ``counts`` has a row per term and a column per source.  Of the overused
    terms each source keeps its first ``top``, of which ties are all kept.
    """
    shares = billionths(counts + _ADDED, totals)
    over = shares - billionths(counts.sum(axis=1) + _ADDED, all_total)[:, None]
    out: list[list] = [[], [], [], []]
    for i, source in enumerate(sources):
        apart = np.abs(shares - shares[:, i:i + 1]).sum(axis=0).tolist()
        found = np.flatnonzero((counts[:, i] > 0) & (over[:, i] > 0))
        if len(found) > top:
            found = found[over[found, i] >= np.partition(over[found, i], len(found) - top)[len(found) - top]]
        rest = [j for j in range(len(sources)) if j != i]
        out[0] += [source] * (len(rest) + len(found))
        out[1] += [sources[j] for j in rest] + terms.take(pa.array(found)).to_pylist()
        out[2] += [apart[j] for j in rest] + over[found, i].tolist()
        out[3] += [True] * len(rest) + [False] * len(found)
    kinds = [pa.string(), pa.string(), pa.int64(), pa.bool_()]
    columns = [pa.array(c, k) for c, k in zip(out, kinds, strict=True)]
    return pa.table([pa.array([lang] * len(out[0]), pa.string()), *columns], names=["lang", "source", "item", "value", "is_pair"])


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_docs: int = 30, top: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank) for every language and source that occur together.

    In part ``pair`` the items are all other sources of the language, with
    the sum over all kept terms of the difference of their shares.  In part
    ``term`` they are the ``top`` terms that the source uses and has a larger
    share of than its language as a whole.  Terms are runs of letters and
    non-ASCII characters, kept per language if ``min_docs`` of its rows hold
    them.  Higher values rank first, then smaller items.

    A null text, language or source counts as an empty one.  A group without
    kept terms is compared like any other; where a language keeps none, all
    its pairs differ by 0.  Repeated rows count as often as they occur.
    """
    columns = [F.coalesce(docs[c].cast("string"), F.lit("")).alias(name) for c, name in
               ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (count_terms(b) for b in batches_of(batches, rows=10_000))

    partial = docs.select(columns).mapInArrow(count, "lang string, source string, term string, n long, n_docs long")
    merged = stored(partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")), "term_counts")
    # One row per kept term; its list is no longer than the language has sources.
    kept = stored(merged.where("term IS NOT NULL").groupBy("lang", "term").agg(
        F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("uses"))
        .where(F.col("n_docs") >= min_docs).select("lang", "term", "uses"), "kept_terms")
    used = kept.select("lang", F.explode("uses").alias("u")).groupBy("lang", "u.source").agg(F.sum("u.n").alias("n"))
    groups = (merged.where("term IS NULL").select("lang", "source").join(used, ["lang", "source"], "left")
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n")))).alias("sources")))
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"))
    # Each language has as many shards as its terms need, at least one.
    langs = stored(groups.join(sizes, "lang", "left").select(
        "lang", "sources", F.coalesce("n_terms", F.lit(0)).alias("n_terms"),
        F.greatest(F.ceil(F.coalesce("n_terms", F.lit(0)) * F.size("sources") / SHARD_CELLS), F.lit(1)).alias("n_shards")), "languages")
    dealt = langs.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_shards") - 1)))
    shards = kept.join(langs.select("lang", "n_shards"), "lang").select(
        "lang", F.pmod(F.xxhash64("term"), F.col("n_shards")).alias("shard"), "term", "uses")

    def compare(about: pa.Table, terms: pa.Table) -> pa.Table:
        lang, n_terms = about["lang"][0].as_py(), about["n_terms"][0].as_py()
        sources = [s["source"] for s in about["sources"][0].as_py()]
        totals = np.array([s["n"] for s in about["sources"][0].as_py()], np.int64)
        uses = terms["uses"].combine_chunks()
        flat = pc.list_flatten(uses)
        counts = np.zeros((len(terms), len(sources)), np.int64)
        if len(flat):
            place = pc.index_in(flat.field("source"), value_set=pa.array(sources, pa.string()))
            counts[pc.list_parent_indices(uses).to_numpy(), place.to_numpy()] = flat.field("n").to_numpy()
        added = _ADDED * max(n_terms, 1)  # of no use without terms, but no total may be 0
        return compare_shard(lang, counts, totals + added, int(totals.sum()) + added, sources,
                             terms["term"].combine_chunks(), top)

    found = stored(dealt.groupBy("lang", "shard").cogroup(shards.groupBy("lang", "shard")).applyInArrow(
        compare, "lang string, source string, item string, value long, is_pair boolean"), "shard_sums")
    pairs = found.where("is_pair").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))
    items = pairs.unionByName(found.where("NOT is_pair").select("lang", "source", "item", "value", F.lit("term").alias("part")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (items.select("lang", "source", "part", "item", "value", F.row_number().over(order).alias("rank"))
            .where((F.col("part") == "pair") | (F.col("rank") <= top)))
