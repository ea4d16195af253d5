"""Listings located in boundaries, against a winding-number test in Python. The
polygons, names and points are made up for the test."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime

import pytest

from staylens.operators.boundaries import locate_listings
from staylens.plans.listings import neighbourhood_boundary_check

DOCUMENTS = "source_file string, landed_at timestamp_ntz, content string"
LISTINGS = "id long, neighbourhood_cleansed string, latitude double, longitude double, ingested_at timestamp_ntz"


def star(r, x, y, size, corners):
    turns = sorted(r.uniform(0, 2 * math.pi) for _ in range(corners))
    ring = [[x + size * r.uniform(0.4, 1) * math.cos(t), y + size * r.uniform(0.4, 1) * math.sin(t)] for t in turns]
    return [*ring, ring[0]]


def winds_around(ring, x, y):
    """Whether the ring winds around the point an odd number of times."""
    turn = 0.0
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        a, b = math.atan2(ay - y, ax - x), math.atan2(by - y, bx - x)
        turn += (b - a + math.pi) % (2 * math.pi) - math.pi
    return round(turn / (2 * math.pi)) % 2 == 1


def test_overlaps_holes_and_odd_features(spark):
    r = random.Random(8)
    shapes, features = {}, []

    def add(name, polygons, kind="MultiPolygon", **more):
        shapes.setdefault(name, []).extend(polygons)
        coordinates = polygons if kind == "MultiPolygon" else polygons[0]
        features.append({"type": "Feature", "properties": {"neighbourhood": name, **more}, "geometry": {"type": kind, "coordinates": coordinates}})

    for i in range(25):
        x, y = r.uniform(-3, 3), r.uniform(-3, 3)
        hole = [[x - 0.1, y - 0.1], [x + 0.1, y - 0.1], [x + 0.1, y + 0.1], [x - 0.1, y - 0.1]]
        add(f"Place {i % 20:02}", [[star(r, x, y, r.choice((0.3, 1, 2)), 40), *([hole] if i % 3 else [])]], r.choice(("Polygon", "MultiPolygon")))
    add("Wide Land", [[[[-9, -9], [9, -9], [9, 9], [-9, 9], [-9, -9]], [[-2, -2], [2, -2], [2, 2], [-2, 2], [-2, -2]]], [star(r, 0, 0, 0.5, 9)]])
    for odd in ({"geometry": None, "properties": {"neighbourhood": "Gone"}}, {"properties": {"neighbourhood": "Gone"}}, {"geometry": features[0]["geometry"]}):
        features.append({"type": "Feature", **odd})
    features.append({"type": "Feature", "properties": {"neighbourhood": "Dot"}, "geometry": {"type": "Point", "coordinates": [0, 0]}})
    day = lambda n: datetime(2026, 1, n)
    old = {"type": "FeatureCollection", "features": [{"type": "Feature", "properties": {"neighbourhood": "Old"}, "geometry": features[0]["geometry"]}]}
    documents = spark.createDataFrame([("a", day(2), json.dumps({"type": "FeatureCollection", "features": features})), ("a", day(1), json.dumps(old))], DOCUMENTS)

    rows = [(i, r.choice(("place 03 ", "Wide land", "PLACE 11", "Nowhere", None)), r.uniform(-4, 4), r.uniform(-4, 4), day(3)) for i in range(600)]
    rows += [(1000, "Place 03", None, 1.0, day(3)), (1001, "Place 03", float("nan"), 1.0, day(3)), (1002, "Wide Land", 50.0, 60.0, day(3)), (1003, None, 0.0, -8.5, day(3))]
    stale = [(i, "Old", 0.0, 0.0, day(1)) for i in range(0, 600, 7)]
    got = {g["id"]: g for g in locate_listings(spark.createDataFrame(rows + stale, LISTINGS), documents).collect()}
    assert len(got) == len(rows)
    for i, name, y, x, _ in rows:
        name = name and name.strip().title()
        where = None
        if y is not None and not math.isnan(y):
            where = sorted(n for n, polygons in shapes.items() if any(sum(winds_around(ring, x, y) for ring in p) % 2 for p in polygons))
        stated = name in where if where is not None and name in shapes else None
        assert (got[i]["neighbourhood"], got[i]["found_in"], got[i]["in_stated"]) == (name, where, stated), i
    assert sum(len(g["found_in"] or ()) > 1 for g in got.values()) > 50


def test_no_boundaries(spark):
    rows = spark.createDataFrame([(1, "A", 1.0, 1.0, datetime(2026, 1, 1))], LISTINGS)
    assert [tuple(r) for r in locate_listings(rows, spark.createDataFrame([], DOCUMENTS)).collect()] == [(1, "A", [], None)]


def test_most_sample_listings_lie_where_they_say(spark, sf001):
    found = neighbourhood_boundary_check(spark, sf001)
    told = found.where("in_stated is not null").count()
    assert told > 0.5 * found.count()
    assert found.where("in_stated").count() > 0.5 * told


@pytest.mark.parametrize("column", ["found_in", "in_stated"])
def test_null_without_coordinates(spark, sf001, column):
    found = neighbourhood_boundary_check(spark, sf001)
    assert found.where(f"found_in is null and {column} is not null").count() == 0
