"""Which neighbourhood boundaries a listing lies in.

Boundaries are cut into the rows of a grid: for each row, a polygon keeps only the
edges that reach into it. A point meets the polygons of its own cell alone, and is
inside one when a ray to the east crosses an odd number of those edges, so holes
lie outside. The grid follows from the polygons' extent and holds some hundred
cells a polygon, whatever their size. A cell carries all its polygons, so that each
listing joins at most one row and needs no grouping afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import title_case
from staylens.operators.history import latest_rows
from staylens.sources.landing import geojson_features
from staylens.sources.tables import cut_lineage

CELLS = 64  # cells a polygon covers, about
_RINGS = "array<array<array<double>>>"


def boundary_polygons(documents: DataFrame) -> DataFrame:
    """``name`` and ``rings`` of every polygon in the newest boundary document.
    Features without a name or of another geometry are left out."""
    newest = documents.orderBy(F.desc("landed_at")).limit(1)  # a few documents, one row each
    shapes = geojson_features(newest).where(F.col("neighbourhood").isNotNull())
    kind = F.get_json_object("geometry", "$.type")
    one = F.from_json("geometry", f"struct<coordinates: {_RINGS}>")["coordinates"]
    many = F.from_json("geometry", f"struct<coordinates: array<{_RINGS}>>")["coordinates"]
    polygons = F.when(kind == "Polygon", F.array(one)).when(kind == "MultiPolygon", many)
    return shapes.select(title_case("neighbourhood").alias("name"), F.explode(polygons).alias("rings"))


def _grid_size(edges: DataFrame) -> float:
    """Cell width at which all polygons together cover a bounded number of cells."""
    spans = edges.groupBy("polygon").agg((F.max(F.greatest("x1", "x2")) - F.min(F.least("x1", "x2"))).alias("w"), (F.max(F.greatest("y1", "y2")) - F.min(F.least("y1", "y2"))).alias("h"))
    n, area, around = spans.agg(F.count("*"), F.sum(F.col("w") * F.col("h")), F.sum(F.col("w") + F.col("h"))).first()
    if not n:
        return 1.0
    return max((area / (CELLS * n)) ** 0.5, around / (CELLS * n)) or 1.0


def boundary_cells(polygons: DataFrame) -> tuple[DataFrame, float]:
    """``cell_x``, ``cell_y`` and the polygons there: their names and the edges
    that a ray from the cell may cross; and the width of the cells."""
    ring = polygons.withColumn("polygon", F.monotonically_increasing_id()).select("polygon", "name", F.explode("rings").alias("ring"))
    ends = F.arrays_zip(F.slice("ring", 1, F.greatest(F.size("ring") - 1, F.lit(0))).alias("a"), F.slice("ring", 2, F.greatest(F.size("ring") - 1, F.lit(0))).alias("b"))
    edges = ring.select("polygon", "name", F.explode(ends).alias("e")).select(
        "polygon", "name", *(F.col(f"e.{p}").getItem(i).alias(f"{c}{n}") for p, n in (("a", 1), ("b", 2)) for i, c in enumerate("xy"))
    )
    edges = cut_lineage(edges)  # the polygons' numbers must not change from here on
    size = _grid_size(edges)
    cell = lambda c: F.floor(c / size)
    rows = edges.withColumn("cell_y", F.explode(F.sequence(cell(F.least("y1", "y2")), cell(F.greatest("y1", "y2")))))
    rows = rows.groupBy("polygon", "name", "cell_y").agg(
        cell(F.min(F.least("x1", "x2"))).alias("west"), cell(F.max(F.greatest("x1", "x2"))).alias("east"), F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges")
    )
    cells = rows.withColumn("cell_x", F.explode(F.sequence("west", "east")))
    return cells.groupBy("cell_x", "cell_y").agg(F.collect_list(F.struct("name", "edges")).alias("polygons")), size


def _inside(edges: Column, x: Column, y: Column) -> Column:
    def crossed(e: Column) -> Column:
        return ((e["y1"] > y) != (e["y2"] > y)) & (x < e["x1"] + (y - e["y1"]) * (e["x2"] - e["x1"]) / F.nullif(e["y2"] - e["y1"], F.lit(0.0)))

    return F.size(F.filter(edges, crossed)) % 2 == 1


def locate_listings(listings: DataFrame, documents: DataFrame) -> DataFrame:
    """For the newest row of each listing: its stated ``neighbourhood``, the names of
    all boundaries it was ``found_in`` (sorted; null without coordinates), and
    whether the stated one is among them (``in_stated``; null if that cannot be
    told or no boundary has that name)."""
    polygons = cut_lineage(boundary_polygons(documents))
    cells, size = boundary_cells(polygons)
    x, y = (F.col(c).try_cast("double") for c in ("longitude", "latitude"))
    placed = ~(F.isnan(x) | F.isnan(y) | x.isNull() | y.isNull())
    points = latest_rows(listings.select("id", "neighbourhood_cleansed", "latitude", "longitude", "ingested_at")).select(
        "id", title_case("neighbourhood_cleansed").alias("neighbourhood"), F.when(placed, x).alias("x"), F.when(placed, y).alias("y")
    )
    points = points.withColumn("cell_x", F.floor(F.col("x") / size)).withColumn("cell_y", F.floor(F.col("y") / size))
    names = polygons.select(F.col("name").alias("neighbourhood"), F.lit(True).alias("known")).distinct()
    around = F.filter("polygons", lambda p: _inside(p["edges"], F.col("x"), F.col("y")))
    found = F.array_sort(F.array_distinct(F.transform(around, lambda p: p["name"])))
    found = F.when(F.col("x").isNotNull(), F.coalesce(found, F.array().cast("array<string>")))
    located = points.join(cells, ["cell_x", "cell_y"], "left").select("id", "neighbourhood", found.alias("found_in"))
    stated = F.when(F.col("known"), F.array_contains("found_in", F.col("neighbourhood")))
    return located.join(names, "neighbourhood", "left").select("id", "neighbourhood", "found_in", stated.alias("in_stated"))
