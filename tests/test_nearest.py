"""Nearest listings against distances between all pairs of made-up places."""

import numpy as np
import pytest

from kegline.operators import nearest


def arc_km(a, b):
    (lon, lat), (lon2, lat2) = np.radians(a), np.radians(b)
    h = np.sin((lat2 - lat) / 2) ** 2 + np.cos(lat) * np.cos(lat2) * np.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(min(h, 1)))


def listed(spark, places):
    rows = [("20250101000000", str(i), None if p is None else str(p[0]), None if p is None else f" {p[1]} ") for i, p in enumerate(places)]
    return spark.createDataFrame(rows, "snapshot string, id string, longitude string, latitude string")


@pytest.mark.parametrize("cell", [4000, 12])
def test_no_listing_left_out_is_nearer(spark, monkeypatch, cell):
    monkeypatch.setattr(nearest, "CELL", cell)
    r = np.random.default_rng(4)
    places = [*r.normal((-97, 33), 0.05, (60, 2)).round(3).tolist(), *(r.random((40, 2)) * (360, 180) - (180, 90)).tolist(),
              *[[10.5, 50.25]] * 30, [180, 0], [-180, 0], [179.9, 0], [0, 90], [120, 90], [0, -90]]
    got = nearest.nearest_listings(listed(spark, [*places, None, (181, 0), (0, "x")]), k=5).collect()
    for i, p in enumerate(places):
        mine = sorted((x for x in got if x.id == str(i)), key=lambda x: x["rank"])
        assert [x["rank"] for x in mine] == [1, 2, 3, 4, 5] and len({x.neighbor_id for x in mine} - {str(i)}) == 5
        assert [x.distance_km for x in mine] == pytest.approx([arc_km(p, places[int(x.neighbor_id)]) for x in mine], abs=1e-4)
        best = sorted(arc_km(p, q) for j, q in enumerate(places) if j != i)[:5]
        assert [x.distance_km for x in mine] == pytest.approx(best, abs=1e-4)
    assert len(got) == 5 * len(places)


def test_few_listings_get_all_others(spark):
    got = nearest.nearest_listings(listed(spark, [(1, 1), (1, 1), (3, 1)]), k=5).collect()
    assert sorted((x.id, x["rank"]) for x in got) == [(i, n) for i in "012" for n in (1, 2)]
    assert {x.distance_km for x in got if {x.id, x.neighbor_id} == {"0", "1"}} == {0.0}
    assert nearest.nearest_listings(listed(spark, [(1, 1)])).count() == 0
    assert nearest.nearest_listings(listed(spark, [None])).count() == 0
