"""Acceptance rules of the approximate and learned jobs on sf0.01."""

import math
from collections import Counter

from pyspark.sql import functions as F

from kegline import jobs, tables
from kegline.functions.text import standardize
from kegline.operators import learning, sketches
from tests.compare import data_dir


def test_approx_distinct_within_five_percent(spark):
    recs = tables.records(spark, data_dir())
    exact = {r[0]: r[1] for r in recs.groupBy(standardize("state").alias("s"))
             .agg(F.count_distinct("id")).collect()}
    est = {r[0]: r[1] for r in sketches.approx_distinct_by_state(recs).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())


def test_city_quantiles_within_rank_error(spark):
    recs = tables.records(spark, data_dir())
    latest = recs.agg(F.max("snapshot")).first()[0]
    rows = recs.where(F.col("snapshot") == latest).select(
        "id", standardize("state").alias("state"), standardize("city").alias("city"))
    per = (rows.where("state IS NOT NULL AND city IS NOT NULL").groupBy("state", "city")
           .agg(F.count_distinct("id").alias("c")).collect())
    by_state = {}
    for r in per:
        by_state.setdefault(r.state, []).append(r.c)
    out = {r.state: r for r in sketches.approx_city_quantiles(recs).collect()}
    for state, values in by_state.items():
        values.sort()
        n = len(values)
        assert out[state].n_cities == n
        for q, got in ((0.5, out[state].p50), (0.9, out[state].p90), (0.99, out[state].p99)):
            exact_pos = math.ceil(q * n)
            ok = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(p - exact_pos) <= 0.01 * n + 1 for p in ok)


def test_stratified_sample_is_reproducible(spark):
    a = sorted(r.id for r in jobs.stratified_sample(spark, data_dir()).collect())
    b = sorted(r.id for r in jobs.stratified_sample(spark, data_dir()).collect())
    assert a == b and len(a) == len(set(a)) and a


def test_type_classifier_beats_majority(spark):
    folder = data_dir()
    out = jobs.type_classifier(spark, folder).toPandas()
    recs, types = tables.records(spark, folder), tables.brewery_types(spark, folder)
    listings = learning.with_valid_type(learning.snapshot_listings(recs), types)
    train = listings.where("valid AND name IS NOT NULL").where(~learning.is_holdout())
    majority = train.groupBy("type").count().orderBy(F.desc("count")).first()[0]
    accuracy = (out.label == out.predicted).mean()
    assert accuracy >= (out.label == majority).mean() + 0.05
    assert set(out.predicted) <= {r[0] for r in types.select("type_code").collect()}


def test_location_clusters_are_a_kmeans_fixed_point(spark):
    recs = tables.records(spark, data_dir())
    out = learning.location_clusters(recs, k=20, seed=3).toPandas()
    pts = learning.coordinate_points(recs).toPandas().merge(out, on="id")
    centers = out.drop_duplicates("cluster").set_index("cluster")[["center_lat", "center_lon"]]
    means = pts.groupby("cluster")[["lat", "lon"]].mean()
    for c, row in means.iterrows():
        assert math.isclose(row.lat, centers.loc[c, "center_lat"], rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(row.lon, centers.loc[c, "center_lon"], rel_tol=1e-6, abs_tol=1e-9)
    for p in pts.itertuples():
        own = (p.lat - p.center_lat) ** 2 + (p.lon - p.center_lon) ** 2
        best = min((p.lat - r.center_lat) ** 2 + (p.lon - r.center_lon) ** 2 for r in centers.itertuples())
        assert best >= own * (1 - 1e-6) - 1e-12


def test_filled_types_beat_the_commonest_type(spark):
    folder = data_dir()
    filled = learning.missing_type_fill(tables.records(spark, folder), tables.brewery_types(spark, folder), holdout=True)
    rows = [(r.id[-1] in "012", r.type, r.predicted) for r in filled.where("NOT imputed").collect()]
    commonest, _ = Counter(t for held, t, _ in rows if not held).most_common(1)[0]
    held = [(t, p) for h, t, p in rows if h]
    share = sum(t == commonest for t, _ in held) / len(held)
    assert sum(t == p for t, p in held) / len(held) >= share + 0.05
