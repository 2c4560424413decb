"""Nearest places against every pair, on made-up points all over the globe."""

from __future__ import annotations

import math

import numpy as np

from bazaar.operators.nearest import nearest_places


def distance(a: tuple, b: tuple) -> float:
    (lat1, lng1), (lat2, lng2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_places_anywhere(spark):
    random = np.random.default_rng(7)
    points = [(f"p{k}", *map(float, row)) for k, row in enumerate(random.uniform((-90, -180), (90, 180), (60, 2)))]
    points += [("pole", 90.0, 12.0), ("east", -17.0, 179.99), ("west", -17.0, -180.0), ("town", -23.5, -46.6)]
    places = [(f"s{k:03}", *map(float, row)) for k, row in enumerate(random.normal((-23.5, -46.6), 0.5, (150, 2)))]
    places += [("fiji", -17.1, 179.9), ("samoa", -17.0, -179.9), ("s001", 89.0, -60.0), *[(f"twin{k}", -17.0, 179.5) for k in range(5)]]
    odd = [(None, 0.0, 0.0), ("void", None, 1.0), ("nan", float("nan"), 1.0), ("far", 90.5, 0.0), ("wide", 0.0, 181.0)]
    schema = "{} string, latitude double, longitude double"
    given = spark.createDataFrame(points + odd, schema.format("zip")), spark.createDataFrame(places + places[:3] + odd, schema.format("seller"))
    found = nearest_places(*given, 3, "zip", "seller").collect()
    assert len(found) == 3 * len(points)
    for name, *at in points:
        nearest: dict[str, float] = {}
        for seller, *place in places:
            nearest[seller] = min(nearest.get(seller, math.inf), distance(at, place))
        expected = sorted(nearest.items(), key=lambda item: (round(item[1], 6), item[0]))[:3]
        own = sorted((r for r in found if r.zip == name), key=lambda r: r.place)
        assert [r.place for r in own] == [1, 2, 3] and [r.seller for r in own] == [seller for seller, _ in expected], name
        assert np.allclose([r.distance_km for r in own], [km for _, km in expected])


def test_fewer_places_than_wanted(spark):
    one = spark.createDataFrame([("a", 1.0, 2.0)], "id string, latitude double, longitude double")
    other = one.withColumnRenamed("id", "place_id")
    assert [tuple(r) for r in nearest_places(one, other, 3, "id", "place_id").collect()] == [("a", 1, "a", 0.0)]
    assert nearest_places(one, other.limit(0), 3, "id", "place_id").count() == 0
    assert nearest_places(one.limit(0), other, 3, "id", "place_id").count() == 0
