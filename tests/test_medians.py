"""Medians of coordinates against those of plain sorted lists."""

import random
from statistics import median

from kegline.operators.places import exact_medians


def test_medians_equal_those_of_sorted_lists(spark):
    rng = random.Random(5)
    points = {f"g{n}": [(rng.choice([-33.5, 12.0, rng.uniform(-90, 90)]), rng.uniform(7.001, 7.02)) for _ in range(n)]
              for n in (1, 2, 3, 10, 501, 1000)}
    points["far"] = [(-90.0, -180.0), (90.0, 180.0)]
    points["same"] = [(1.005, 2.0)] * 7
    rows = spark.createDataFrame([(g, *p) for g, ps in points.items() for p in ps], "group string, lat double, lon double")
    found = {r.group: (r.lat, r.lon) for r in exact_medians(rows).collect()}
    assert set(found) == set(points)
    for group, ps in points.items():
        for axis in (0, 1):
            assert abs(found[group][axis] - median(p[axis] for p in ps)) < 1e-12
