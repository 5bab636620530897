"""Operators over whole sources or all vectors: divergence, mixing and whitening."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kegline.llm import divergence, mixing, queries, whitening

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def divergence_by_force(docs, min_docs, top):
    counts, held, rows = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in ((r.lang or "", r.source or "", r.text or "") for r in docs):
        words = TERM.findall(text.translate(LOWER))
        counts[lang, source].update(words)
        held[lang].update(set(words))
    for lang in {k[0] for k in counts}:
        kept = [t for t, n in held[lang].items() if n >= min_docs]
        groups = {s: c for (other, s), c in counts.items() if other == lang}

        def shares(c):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10 ** 9 * (c[t] + 5) // total for t in kept}

        own, whole = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s, p in own.items():
            pairs = sorted((-sum(abs(p[t] - own[o][t]) for t in kept), o.encode()) for o in own if o != s)
            terms = sorted((whole[t] - p[t], t.encode()) for t in kept if groups[s][t] and p[t] > whole[t])[:top]
            for part, found in (("pair", pairs), ("term", terms)):
                rows |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)}
    return rows


@pytest.fixture()
def sourced(spark, prose):
    """Documents of several sources and languages, some null, empty, very long or repeated."""
    words = prose(7, 60).split() + ["É", "ẞ", "don't", "a1b", "ONE\x00two"]
    r = np.random.default_rng(4)
    rows = [(i, " ".join(r.choice(words, int(r.integers(0, 40)))), ["en", "de", None][i % 3], [None, "a", "b", "ü", "c"][int(r.integers(5))], i, 1)
            for i in range(600)]
    rows += [(900, None, "xx", "a", 1, 1), (901, "", "xx", "b", 1, 1), (902, "word " * 200_000, "en", "long", 1, 1)] + [(903, "same text", "en", "a", 1, 1)] * 40
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n int, term int").repartition(3)


def test_divergence_equals_brute_force(sourced, monkeypatch):
    monkeypatch.setattr(divergence, "SHARD_CELLS", 100)  # several shards for each language
    got = {tuple(r) for r in divergence.source_divergence(sourced, min_docs=10, top=7).collect()}
    assert got == divergence_by_force(sourced.collect(), 10, 7)
    assert any(r[0] == "xx" and r[2:5] == ("pair", "b", 0) for r in got)
    assert divergence.source_divergence(sourced.limit(0)).count() == 0


def test_shares_are_exact_for_very_large_counts():
    count, total = np.array([10 ** 14 + 7, 3]), np.array([3 * 10 ** 14, 7])
    assert divergence.billionths(count, total).tolist() == [1 + 10 ** 9 * c // t for c, t in zip(count.tolist(), total.tolist(), strict=True)]


def test_mix_meets_its_targets_and_can_be_repeated(sourced):
    got = mixing.copies_of_documents(sourced)
    rows = got.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.copies_of_documents(sourced.repartition(7)).collect()))
    texts = {r.doc_id: r.text for r in sourced.collect()}
    assert all(r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.id] or "")) and 0 <= r.copies <= 3 for r in rows)
    sizes = {r.source: (r.source_size, r.target) for r in rows}
    assert sum(t for _, t in sizes.values()) == pytest.approx(sum(s for s, _ in sizes.values()))
    # Names in order are a, b, c, long, ü and null, with weights 1, 2, 3, 1, 2, 3; only "long" is not full.
    assert all(t == 3 * s for name, (s, t) in sizes.items() if name != "long")
    once = mixing.mix_documents(sourced)
    assert once.columns == sourced.columns and once.count() == sum(r.copies for r in rows)
    assert mixing.copies_of_documents(sourced.limit(0)).count() == 0 and mixing.mix_documents(sourced.limit(0)).count() == 0
    assert mixing.copies_of_documents(sourced.where("text IS NULL")).first().copies == 0


def test_full_sources_leave_their_share_to_others(spark):
    sources = spark.createDataFrame([("a", 10, 1.0), ("b", 100, 2.0), ("c", 1000, 3.0), ("d", 0, 1.0)], "source string, source_size long, weight double")
    got = {r.source: r.target for r in mixing.share_out(sources, 3).collect()}
    assert got == {"a": 30, "b": 300, "c": 780, "d": 0}


def test_partial_copies_bring_sources_near_their_targets(spark, prose):
    r = np.random.default_rng(8)
    docs = spark.createDataFrame([(i, "w " * int(r.pareto(1.2) * 20 + 1), f"s{i % 4}") for i in range(2000)], "doc_id long, text string, source string")
    sums = mixing.copies_of_documents(docs).groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(x.taken / x.target - 1) < 0.05 for x in sums.collect())


@pytest.mark.parametrize("values", [
    np.linspace(1, 9, 30), np.append(np.full(6, 5.0) + 1e-9 * np.arange(6), np.linspace(0, 1, 20)), np.append(1e6, np.full(5, 1e-3)), np.zeros(4), np.ones(1)])
def test_refinement_corrects_single_precision(values):
    q, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))
    a = q * values @ q.T
    a = (a + a.T) / 2
    found, x = whitening.refine_eigenvectors(a, np.linalg.eigh(a.astype(np.float32))[1])
    assert np.abs(x.T @ x - np.eye(len(a))).max() < 1e-15
    assert np.abs(a @ x - x * found).max() <= 1e-17 * len(a) * max(np.abs(a).max(), 1)


def test_whitening_equals_a_direct_solution(spark):
    r = np.random.default_rng(5)
    x = (r.normal(size=(400, 12)) * np.arange(1, 13) * 50).astype(int) + 100_000
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(900, None, 0), (901, [None] * 12, 0), (902, [1, 2], 0), (903, [1, 2], 0), (904, [], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<long>, n int").repartition(4)
    got = {r.id: r for r in whitening.whiten(vectors, 5).collect()}
    assert set(got) == {*range(400), 902, 903} and got[902].whitened == got[903].whitened == [] and got[902].n == 2
    assert all(got[i].deviation == int(((400 * x[i] - x.sum(0)) ** 2).sum()) and got[i].n == 400 for i in range(400))
    values, vectors_ = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ vectors_[:, :-6:-1] / np.sqrt(values[:-6:-1])
    assert np.abs(np.abs([got[i].whitened for i in range(400)]) - np.abs(want)).max() < 1e-9
    assert got[0].explained == pytest.approx(values[:-6:-1] / values.sum()) and got[0].identity_error < 1e-9
    assert whitening.whiten(vectors.limit(0)).count() == 0


def test_products_beyond_64_bits_are_exact():
    big = np.array([[3 * 10 ** 9, 5], [7, 4 * 10 ** 9]])
    assert whitening.exact_product(big, big * 3).tolist() == (big.astype(object) @ (big.astype(object) * 3)).tolist()


def test_queries_over_a_data_folder(spark, sourced, tmp_path):
    sourced.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, [0.01 * i, float("nan") if i == 3 else 0.5 * (i % 7)]) for i in range(20)], "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    mix = queries.source_mix(spark, str(tmp_path))
    assert mix.columns == ["doc_id", "size", "source_size", "target", "taken"] and mix.where("taken > 3 * size").count() == 0
    white = queries.whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert len(white) == 38 and set(white.n) == {19} and white.identity_error.max() < 1e-9 and set(white.component) == {1, 2}
    assert {r.part for r in queries.source_word_use(spark, str(tmp_path)).select("part").distinct().collect()} == {"pair", "term"}
