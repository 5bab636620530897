"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kegline.llm import (
    decontamination, divergence, language, mixing, packing, personal, quality, repeats, search, secrets, sharding, simhash, whitening,
)
from kegline.llm.spans import joined, n_of, of_kinds
from kegline.tables import read_table


def _hex_sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard, one of 64, that every document belongs to."""
    docs = read_table(spark, data_dir, "documents")
    return sharding.assign_shards(docs.select("doc_id", "source"), [f"shard-{i:03}" for i in range(64)], ["doc_id"])


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document belong to passages of ten words that benchmark items hold, and of which items."""
    found = decontamination.find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        _hex_sha256(F.array_join("item_ids", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats text of 400 bytes or more, and a digest of what is left."""
    found = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts per plain pattern, a digest of these and all spans."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *(n_of(F.col("spans"), k).alias(f"n_{k}") for k in secrets.BASE_KINDS),
                        _hex_sha256(joined(of_kinds(F.col("spans"), secrets.BASE_KINDS))).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every tokenised document with its place in a sequence of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"),
                                  os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rows most similar to every fiftieth embedding, by whole-number inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.transform("embedding", lambda x: F.when(
        ~F.isnan(x) & (F.abs(x) != float("inf")), F.floor(x.cast("double") * 256))).alias("embedding"))
    return search.nearest_vectors(vectors, F.col("vec_id") % 50 == 0)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page and of every plain document, with its probability.

    A document's source stands in for the host that a page has.  The letter
    model learns from the documents' declared languages.
    """
    docs, pages = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "pages")
    rows = docs.select("doc_id", F.lit(None).cast("long").alias("page_id"), F.col("text").alias("content"),
                       F.concat(F.lit("corpus://"), "source").alias("address")).unionByName(
        pages.select(F.lit(None).cast("long").alias("doc_id"), "page_id", F.col("html").alias("content"), F.col("url").alias("address")))
    found = language.identify_language(rows.withColumn("key", F.struct("doc_id", "page_id")), language.train_letters(docs),
                                       "key", "content", "address")
    return found.select("doc_id.doc_id", "doc_id.page_id", "host", "declared", "text_lang", "lang", "probability")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per plain pattern, a digest of these and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = personal.find_personal_data(docs, personal.train_field(docs))
    return found.select("doc_id", *(n_of(F.col("base"), k).alias(f"n_{k}") for k in personal.KINDS),
                        _hex_sha256(joined(F.col("base"))).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled rows that aren't held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = quality.train_quality(docs, labels.where(bucket != 2))
    return quality.score_quality(docs, model).select(
        "doc_id", F.coalesce(bucket == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates that it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def source_word_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of every source departs from the other sources of its language, and by which terms."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 1, 2 and 3 in turns."""
    return mixing.copies_of_documents(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's first eight whitened components, from its entries as whole 1024ths.

    Vectors with an entry that is null, not finite or too large for a long
    take no part; a deviation beyond 64 bits is null.
    """
    def fixed_point(x: Column) -> Column:
        x = x.cast("double")
        return F.when(~F.isnan(x) & (F.abs(x) < float(1 << 52)), F.floor(x * 1024) + 100_000)

    found = whitening.whiten(read_table(spark, data_dir, "embeddings").select("vec_id", F.transform("embedding", fixed_point).alias("embedding")))
    each = F.posexplode(F.arrays_zip("whitened", "explained"))
    return found.select("id", "n", "deviation", "identity_error", each).select(
        F.col("id").alias("vec_id"), (F.col("pos") + 1).alias("component"), "n", F.expr("try_cast(deviation AS long)").alias("deviation"),
        "col.whitened", "col.explained", "identity_error")
