"""Operators that place and compare rows: shards, packing, vectors, languages, and the pipeline."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kegline.llm import language, packing, search, sharding
from kegline.llm.texts import batches_of, without_rows

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_slots_are_shared_evenly_and_few_move():
    names = [f"s{i}" for i in range(20)]
    before, after = (sharding.fill_table(n, 4099) for n in (names, names[:-1]))
    sizes = Counter(before).values()
    assert max(sizes) - min(sizes) <= 1
    assert sum(a != b for a, b in zip(before, after, strict=True)) < 4099 * 0.15
    for n_slots, shards in ((4100, names), (7, names), (11, []), (11, ["a", "a"])):
        with pytest.raises(ValueError):
            sharding.fill_table(shards, n_slots)


def test_rows_with_equal_keys_share_a_shard(spark):
    docs = spark.createDataFrame([(i % 500 if i % 7 else None, i, "old") for i in range(3000)], "doc_id long, _slot int, shard string")
    got = sharding.assign_shards(docs, ["a", "b", "c"], ["doc_id"], 101)
    assert got.columns == docs.columns and got.count() == 3000
    assert got.groupBy("doc_id").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
    assert sharding.assign_shards(docs.limit(0), ["a"], ["doc_id"], 101).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    r = np.random.default_rng(2)
    lengths = np.sort(r.integers(1, 65, 500))[::-1]
    _, offset = packing.best_fit(lengths, 64)
    rooms: list[int] = []
    for length, at in zip(lengths.tolist(), offset.tolist(), strict=True):
        room = min((x for x in rooms if x >= length), default=64)
        assert at == 64 - room
        if room in rooms:
            rooms.remove(room)
        rooms.append(room - length)


def test_pieces_hold_every_token_once(table, prose, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "PACKED_TOGETHER", 40)
    texts = [None, "", " " * 1_100_000, "<|endoftext|> é", *(prose(i, 5 + 13 * i) for i in range(60))]
    docs = table([*texts, prose(9, 20), prose(9, 20)], [*range(len(texts)), 900, 900])
    got = packing.pack_documents(docs, VOCABULARY, room=256).collect()
    exact = Tokenizer.from_file(VOCABULARY)
    for i, text in enumerate(texts):
        ids = np.array([*exact.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert {r.doc_tokens for r in pieces} == {len(ids)} == {sum(r.length for r in pieces)}
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in pieces)
    sequences: dict = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == [0, *np.cumsum([n for _, n in held])[:-1]] and sum(n for _, n in held) <= 256
    assert packing.pack_documents(docs.limit(0), VOCABULARY).count() == 0


def test_nearest_vectors_match_a_full_sort(spark):
    r = random.Random(8)
    vectors = [(i, [r.randint(-2, 2) for _ in range(3)]) for i in range(200)]
    odd = [(200, None), (201, [1, None, 2]), (202, [1.0, float("nan"), 1]), (203, [float("inf"), 1, 1]), (None, [1, 1, 1]), (204, [2, 2]), (206, [3, 3])]
    docs = spark.createDataFrame([(i, v and [None if x is None else float(x) for x in v], 0) for i, v in vectors + odd],
                                 "vec_id long, embedding array<double>, score int").repartition(5)
    got = search.nearest_vectors(docs, F.col("vec_id") % 4 == 0, k=5, query_tile=16, candidate_tile=30).collect()
    known = vectors + odd[-2:]
    for i, v in known:
        if i % 4 == 0:
            best = sorted((-sum(map(lambda a, b: a * b, v, w)), j) for j, w in known if j != i and len(w) == len(v))[:5]
            assert [(-x.score, x.vec_id) for x in sorted((x for x in got if x.query_id == i), key=lambda x: x["rank"])] == best
    assert search.nearest_vectors(docs.limit(0), F.lit(True)).count() == 0


def test_query_tiles_pass_by_shards_without_a_join(spark):
    # A join would keep all candidates of a shard on the heap.
    vectors = spark.range(300).select(F.col("id").alias("vec_id"), F.array(*[F.col("id") % n for n in (5, 7, 40000)]).alias("embedding"))
    found = search.nearest_vectors(vectors, F.col("vec_id") < 9, k=2, query_tile=4, candidate_tile=32)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == 18 and found.where("rank = 1 AND vec_id <> 299 AND query_id > 6").count() == 0


def test_products_stay_exact_when_large():
    for size in (10, 2 ** 28, 2 ** 31):
        a = np.array([[size, 1], [size - 1, -size]], float)
        assert search.products(a, a).tolist() == [[size * size + 1, size * (size - 1) - size], [size * (size - 1) - size, (size - 1) ** 2 + size ** 2]]


def test_hosts_settle_what_the_text_leaves_open(spark):
    words = {"en": "the and that with this from have", "de": "und der nicht einen auch schon werden"}
    r = random.Random(1)

    def text(lang: str, n: int) -> str:
        return " ".join(r.choices(words[lang].split(), k=n))

    model = language.train_letters(spark.createDataFrame([(lang, text(lang, 60)) for lang in words for _ in range(10)] + [(None, "x"), ("en", None)], "lang string, text string"))
    pages = [(i, f"https://www.shop{i % 2}.example/{i}", f'<html lang="{"en" if i % 2 else "de"}"><p>{text("en" if i % 2 else "de", 40)}</p>') for i in range(40)]
    pages += [(100, "https://www.shop0.example/x", ""), (101, "https://www.shop1.example/y", None), (102, None, text("de", 50)), (103, "junk", "<html lang=xx>")]
    found = language.identify_language(spark.createDataFrame(pages, "page_id long, url string, html string"), model).collect()
    got = {x.doc_id: x.lang for x in found}
    assert all(got[i] == ("en" if i % 2 else "de") for i in range(40))
    assert (got[100], got[101], got[102]) == ("de", "en", "de") and len(found) == 44
    late = spark.createDataFrame([(1, None, f"<!-- {'x' * 5000} --><html lang='de'><p>")], "page_id long, url string, html string")
    assert [(x.declared, x.lang) for x in language.identify_language(late, model).collect()] == [("de", "de")]
    other = spark.createDataFrame([(1, None, '<html data-lang="en" lang="de">')], "page_id long, url string, html string")
    assert language.identify_language(other, model).first().declared == "de"
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert language.identify_language(empty, model).count() == 0
    untaught = language.train_letters(spark.createDataFrame([], "lang string, text string"))
    assert {x.lang for x in language.identify_language(spark.createDataFrame(pages, "page_id long, url string, html string"), untaught).collect()} == {None}


def test_stages_of_the_pipeline_on_odd_tables(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, n = docs.columns, docs.count()
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns and 0 < docs.count() <= n
            n = docs.count()
    assert docs.select("doc_id").distinct().count() > 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.read.parquet(os.path.join(folder, "documents.parquet")).limit(0), folder).count() == 0


def test_a_pages_own_text_is_no_evidence_of_its_host(spark, prose):
    model = language.train_letters(spark.createDataFrame([("en", "the and of " * 50), ("de", "der und die " * 50)], "lang string, text string"))
    pages = [(i, "http://a.example/", "the and of" if i else "der") for i in range(2)]
    one, both = (language.identify_language(spark.createDataFrame(p, "page_id long, url string, html string"), model, strength=0.001)
                 .where("doc_id = 0").first() for p in (pages[:1], pages))
    assert one.lang == "de" and both.lang == "en"  # the only other page of the host decides, not the page itself


def test_rows_are_dropped_whatever_columns_there_are(spark, tmp_path):
    spark.range(10).selectExpr("id", "id % 2 AS _row", "id AS _ROW_").write.parquet(str(tmp_path / "rows"))
    docs = spark.read.parquet(str(tmp_path / "rows"))
    kept = without_rows(docs, lambda rows, number: rows.where("id > 3").select(number))
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == [(i, i % 2, i) for i in range(4)]


def test_batches_are_cut_by_rows_and_bytes():
    batch = pa.RecordBatch.from_pydict({"i": list(range(9)), "t": ["x" * (5 << 20), None, "y" * (20 << 20), *["z"] * 6]})
    assert [b.num_rows for b in batches_of([batch, batch.slice(0, 0)], rows=4)] == [2, 1, 4, 2]
