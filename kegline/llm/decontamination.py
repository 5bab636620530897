"""Find passages of benchmark items in documents with a prefix-filtered set join.

An item is cut into windows of consecutive words.  A document can only hold
a window if it holds the window's rarest word, so only occurrences of that
word are looked at, and there the whole window is compared at its place.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kegline.llm.texts import without_rows
from kegline.session import ensure_checkpoint_dir

# ASCII letters and digits and all other characters beyond ASCII form words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Windows compared in one pass over the documents.  They are broadcast, so
# their number is bounded; a larger benchmark takes several passes.
WINDOWS_AT_ONCE = 200_000


def words_of(text: Column) -> Column:
    """The words of a text in their order, none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def fold(word: Column) -> Column:
    """The word with the letters A to Z in lower case and no other change."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def item_windows(items: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """(window, length, items): every distinct window of folded words, joined by spaces, its
    number of words and the ids, as text, of the items that hold it.

    An item of fewer words than ``size`` is one window; one without words has none.
    """
    words = items.select(items[id_col].cast("string").alias("item"), F.transform(words_of(items[text_col]), fold).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (words.where(F.size("words") > 0)
            .select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window"))
            .groupBy(F.array_join("window", " ").alias("window"), F.size("window").alias("length")).agg(F.collect_set("item").alias("items")))


def find_benchmark_passages(docs: DataFrame, items: DataFrame, size: int = 10, id_col: str = "doc_id", text_col: str = "text",
                            item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) of every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a window, each word
    once; ``item_ids`` are the sorted ids of the items with such windows.
    Every row gives one row, repeated rows too; a null or empty text has no
    words.  Items with a null id count for ``n_hit`` alone.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    windows = item_windows(items, size, item_id_col, item_text_col).checkpoint()
    n_parts = -(-windows.count() // WINDOWS_AT_ONCE) or 1
    texts = docs.select(docs[id_col].alias("doc_id"), words_of(docs[text_col]).alias("words"), F.monotonically_increasing_id().alias("row"))

    found = None
    for part in range(n_parts):
        some = windows.where(F.pmod(F.xxhash64("window"), F.lit(n_parts)) == part)
        # Rarity over all documents of the windows' words; a window with a
        # word that no document has can't occur.
        tokens = some.select("window", "length", "items", F.posexplode(F.split("window", " ")).alias("offset", "word"))
        rarity = (texts.select(F.explode("words").alias("word")).select(fold(F.col("word")).alias("word"))
                  .join(F.broadcast(tokens.select("word").distinct()), "word").groupBy("word").agg(F.count(F.lit(1)).alias("n")))
        prefix = (tokens.join(rarity, "word", "left").groupBy("window", "length", "items")
                  .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")).alias("rare"))
                  .where("rare.n > 0")
                  .select("window", "length", "items", F.col("rare.word").alias("rare_word"), F.col("rare.offset").alias("offset"))
                  .checkpoint())
        # One row for each word; those of no window fall out again, but for
        # the first of each document, which carries its number of words.
        placed = texts.select("row", "doc_id", "words", F.posexplode_outer("words").alias("at", "word"))
        start = F.col("at") - F.col("offset")
        here = fold(F.array_join(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length")), " "))
        hits = (placed.join(F.broadcast(prefix), (fold(F.col("word")) == F.col("rare_word")) & (start >= 0)
                            & (start + F.col("length") <= F.size("words")) & (here == F.col("window")), "left")
                .where("window IS NOT NULL OR coalesce(at, 0) = 0")
                .select("row", "doc_id", F.size("words").alias("n_words"), start.alias("start"), "length", "items"))
        found = hits if found is None else found.unionByName(hits)

    covered = F.flatten(F.collect_set(F.when(F.col("start").isNotNull(), F.sequence("start", F.col("start") + F.col("length") - 1))))
    return (found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.max("n_words").cast("long").alias("n_words"),
                                     F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
                                     F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))
            .drop("row"))


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = 10, text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a window of an item; see ``without_rows`` for what ``docs`` may be."""
    return without_rows(docs, lambda rows, number: find_benchmark_passages(rows, items, size, number, text_col)
                        .where("n_hit > 0").select("doc_id"))
