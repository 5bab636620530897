"""Mix the sources of a corpus to target weights.

The words of every source are summed, and its target divided by them gives
the rate at which its documents repeat.  A document is then taken as often as
the whole part of the rate says, plus once more with a probability of the
fraction that is left.  A hash of its id decides on that copy, so every rerun
takes the same ones.

A few long documents can move a small source far from its target.  So several
seeds are tried in one pass, and each source uses the one that brings it nearest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kegline.llm.texts import broadcast_if_small
from kegline.session import stored

_WORD = r"[^\x20\x09-\x0D]+"
# Draws tried for every source.
_SEEDS = 32


def n_words(text: Column) -> Column:
    """The number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def _drawn(key: Column, seed: Column | int) -> Column:
    """A number from 0 up to 1 that depends on a key and a seed alone."""
    return F.pmod(F.xxhash64(key, F.lit(seed).cast("int") if isinstance(seed, int) else seed), F.lit(1 << 53)) / float(1 << 53)


def weigh_sources(sources: DataFrame, weights: Sequence[int]) -> DataFrame:
    """``sources`` with a weight for each, dealt in turns in the order of their names, null last."""
    # Numbering by partition keeps the sort distributed, however many sources there are.
    numbered = sources.orderBy(F.asc_nulls_last("source")).rdd.zipWithIndex().map(
        lambda row: (*row[0], float(weights[row[1] % len(weights)])))
    return sources.sparkSession.createDataFrame(numbered, T.StructType([*sources.schema.fields, T.StructField("weight", T.DoubleType())]))


def share_out(sources: DataFrame, most: int) -> DataFrame:
    """(source, source_size, target): all words shared by weight, none above ``most`` times its size.

    What a full source leaves is shared again by the weights of the others,
    until no other fills up.
    """
    full, n_full, each = F.lit(False), -1, 0.0
    while True:
        sums = sources.agg(F.sum("source_size").alias("all"), F.coalesce(F.sum(F.when(full, F.col("source_size"))), F.lit(0)).alias("full"),
                           F.sum(F.when(~full, F.col("weight"))).alias("weight"), F.count(F.when(full, 1)).alias("n")).first()
        if sums.n <= n_full or not sums.weight:
            break
        n_full, each = sums.n, (sums["all"] - most * sums["full"]) / sums.weight
        full = F.col("source_size") * most <= F.col("weight") * each
    target = F.when(full, (F.col("source_size") * most).cast("double")).otherwise(F.col("weight") * each)
    return sources.select("source", "source_size", target.alias("target"))


def plan_mix(measured: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3) -> DataFrame:
    """(source, source_size, target, rate, seed) for every source of ``measured`` (id, source, size)."""
    sources = stored(measured.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    targets = share_out(stored(weigh_sources(sources, weights), "weights"), most)
    rates = stored(targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)), "rates")
    left = F.col("rate") - F.floor("rate")
    # Words of each source that every seed takes beyond the whole copies.
    tried = with_rates(measured, rates).groupBy("source").agg(*(
        F.sum(F.when(_drawn(F.col("id"), s) < left, F.col("size")).otherwise(0)).alias(f"_{s}") for s in range(_SEEDS)))
    joined = rates.join(tried, rates["source"].eqNullSafe(tried["source"])).drop(tried["source"])
    away = F.array_min(F.array(*(F.struct(F.abs(F.col(f"_{s}") - left * F.col("source_size")).alias("by"), F.lit(s).alias("seed"))
                                 for s in range(_SEEDS))))
    return stored(joined.select("source", "source_size", "target", "rate", away["seed"].alias("seed")), "mix")


def with_rates(rows: DataFrame, plan: DataFrame, source_col: str = "source") -> DataFrame:
    """``rows`` with the other columns of their source's row in ``plan``."""
    plan = broadcast_if_small(plan.withColumnRenamed("source", "_source"))
    return rows.join(plan, rows[source_col].eqNullSafe(plan["_source"])).drop("_source")


def n_copies(key: Column) -> Column:
    """How often a document is taken, from the columns ``rate`` and ``seed`` of its source."""
    once_more = _drawn(key, F.col("seed")) < F.col("rate") - F.floor("rate")
    return F.floor("rate") + once_more.cast("long")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(id, source, size) of every row, its size in words."""
    return stored(docs.select(docs[id_col].alias("id"), docs[source_col].alias("source"), n_words(docs[text_col]).alias("size")), "sizes")


def copies_of_documents(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3, id_col: str = "doc_id",
                        text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(id, source, size, source_size, target, copies) of every row.

    ``target`` is the number of words that its source should give to a mix as
    large as all of ``docs``.  Sources have the ``weights`` in turns; none is
    taken more than ``most`` times.  A null text has no words, a null source
    is one of its own, and rows with equal ids are taken equally often.
    """
    measured = measure(docs, id_col, text_col, source_col)
    return with_rates(measured, plan_mix(measured, weights, most)).select(
        "id", "source", "size", "source_size", "target", n_copies(F.col("id")).alias("copies"))


def mix_documents(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3, id_col: str = "doc_id",
                  text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with each row as often as the mix takes it, see ``copies_of_documents``."""
    plan = plan_mix(measure(docs, id_col, text_col, source_col), weights, most).select("source", "rate", "seed")
    names = [f"_{i}" for i in range(len(docs.columns))]
    rows = with_rates(docs.toDF(*names), plan, names[docs.columns.index(source_col)])
    taken = rows.withColumn("copies", n_copies(F.col(names[docs.columns.index(id_col)])).cast("int"))
    return taken.select(*names, F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(*names).toDF(*docs.columns)
