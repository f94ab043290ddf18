"""Searches from points or features to the features of a layer by distance.

The layer is copied to the grid cells of its bounding box grown by the
search distance; each point falls in one cell, so an equi-join on the cell
yields every feature that could lie within the distance exactly once. The
distances to the middle of a feature and to one of its vertices decide most
candidates. The exact point-to-geometry distance (great-circle arcs, 0
inside polygons) is computed only for the rest and where it is asked for.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.functions.grids import valid_point
from geoloom.functions.sphere import EARTH_RADIUS_M, haversine_m, radius_degrees
from geoloom.operators.containment import cover_cells, median_extent
from geoloom.operators.proximity import Grid, nearest, nearest_in_rounds, sized_side
from geoloom.session import ensure_checkpoint_dir


def within_distance(points: DataFrame, layer: DataFrame, x: str, y: str, radius_m: float,
                    geom: str = "geom", distance_col: str = "distance_m",
                    how: str = "inner", grid: Grid | None = None) -> DataFrame:
    """Pairs of a point and a layer feature at most ``radius_m`` apart."""
    grid = grid or Grid(max(radius_degrees(radius_m), 1e-3))
    prepared = (layer.where(F.col(geom).isNotNull())
                .withColumn("_verts", G.sphere_vertices(geom))
                .withColumn("_segs", G.sphere_segments(geom))
                .withColumn("_v", G.middle_vertex(geom)))
    cover = sized_side(cover_cells(prepared, grid, geom, margin_m=radius_m)
                       .withColumn("_b", G.circle_around(F.col("_b"))), geom)
    binned = points.withColumn("_pcell", grid.cell(F.col(x), F.col(y)))

    def from_point(use):
        # The vector is worked out for each pair that needs it, so that it isn't shuffled with every point.
        return G.let(F.array(*G.point_vector(x, y)), use)
    dist = from_point(lambda p: G.point_prepared_distance_m(
        p, F.col(x), F.col(y), F.col(geom), F.col("_verts"), F.col("_segs")))
    # Two distances between points decide most pairs; a metre either way covers their rounding.
    # Features too large for a circle have no reach.
    middle, reach = haversine_m(x, y, "_b.lon", "_b.lat"), F.col("_b.reach_m")
    in_reach = F.coalesce(middle <= reach + F.lit(radius_m + 1.0), F.lit(True))
    at_vertex = haversine_m(x, y, F.col("_v")[0], F.col("_v")[1]) <= F.lit(radius_m - 1.0)
    at_edge = from_point(lambda p: G.near_prepared(p, F.col("_verts"), F.col("_segs"), radius_m))
    inside = F.coalesce(middle <= reach + F.lit(1.0), F.lit(True)) & G.contains_point(F.col(geom), x, y)
    within = in_reach & (at_vertex | at_edge | inside)
    cond = (binned["_pcell"] == cover["_cell"]) & within
    if how == "inner":
        out = binned.join(cover, cond).withColumn(distance_col, dist)
        return out.drop("_pcell", "_cell", "_b", "_v", geom, "_verts", "_segs")
    has_cell = F.col("_pcell").isNotNull()
    matched = (binned.where(has_cell).join(cover, cond, "left")
               .withColumn(distance_col, F.when(F.col("_cell").isNotNull(), dist)))
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in cover.schema.fields]
    lone = binned.where(~has_cell).select("*", *nulls, F.lit(None).cast("double").alias(distance_col))
    return matched.unionByName(lone).drop("_pcell", "_cell", "_b", "_v", geom, "_verts", "_segs")


def nearest_within(points: DataFrame, layer: DataFrame, point_key: str, layer_key: str, x: str, y: str,
                   radius_m: float, k: int, growth: float = 4.0, rounds: int = 6) -> DataFrame:
    """The ``k`` nearest layer features within ``radius_m`` of each point, with ``distance_m`` and ``rank``.

    Searches in widening rounds that end at ``radius_m``. Ties go to the lower key; points
    without any feature in reach are left out.
    """
    # Every round reads the layer; it is parsed once and dealt out.
    ensure_checkpoint_dir(points.sparkSession)
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    layer = layer.repartition(parts, layer_key).checkpoint(eager=True)
    extent = median_extent(layer)

    def search(todo, radius):
        pairs = within_distance(todo, layer, x, y, radius, grid=Grid(max(radius_degrees(radius), extent, 1e-3)))
        return nearest(pairs, [point_key], [F.col("distance_m"), F.col(layer_key)], k)
    return nearest_in_rounds(points.where(valid_point(x, y)), point_key, k, radius_m, search, growth, rounds)


def feature_pairs_within(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                         radius_m: float, grid: Grid) -> DataFrame:
    """Distinct (left_key, right_key) pairs whose boxes, the left one grown by
    ``radius_m``, share a grid cell; both layers keep their ``geom``.

    A pair is kept only in the lowest cell both boxes touch, so no distinct
    step is needed.
    """
    def prep(df, side):
        return (df.withColumn(f"_va_{side}", G.all_vertices_xyz("geom"))
                .withColumn(f"_sa_{side}", G.sphere_segments("geom")))
    lc = (cover_cells(prep(left, "l"), grid, margin_m=radius_m).withColumnRenamed("geom", "geom_l")
          .withColumnRenamed("_cell", "cell").withColumnRenamed("_b", "bl"))
    rc = (cover_cells(prep(right, "r"), grid).withColumnRenamed("geom", "geom_r")
          .withColumnRenamed("_cell", "cell").withColumnRenamed("_b", "br"))
    joined = lc.join(rc, "cell")
    dlat = radius_degrees(radius_m) + 1e-9
    meet = (F.col("bl.ymin") - dlat <= F.col("br.ymax")) & (F.col("br.ymin") <= F.col("bl.ymax") + dlat)
    if radius_m == 0:
        # Longitudes are compared only here: a grown box may reach across the date line.
        meet &= (F.col("bl.xmin") <= F.col("br.xmax")) & (F.col("br.xmin") <= F.col("bl.xmax"))
        # Boxes that meet share a block of cells, whose first is that of the shared corner.
        first = grid.cell(F.greatest("bl.xmin", "br.xmin"), F.greatest("bl.ymin", "br.ymin"))
    else:
        first = F.array_min(F.array_intersect(
            grid.box_cover(F.col("bl.xmin"), F.col("bl.ymin"), F.col("bl.xmax"), F.col("bl.ymax"), radius_m),
            grid.box_cover(F.col("br.xmin"), F.col("br.ymin"), F.col("br.xmax"), F.col("br.ymax"))))
    return joined.where(meet).where(F.col("cell") == first).drop("cell", "bl", "br")


def nearest_feature_over_all(left: DataFrame, right: DataFrame, left_key: str,
                             right_key: str, group: list[str] | None = None,
                             first_radius_m: float = 5000.0, growth: float = 10.0) -> DataFrame:
    """For each left feature (and right ``group`` value), the nearest right feature.

    Rounds of growing radius: a (left, group) whose best candidate lies
    within the round's radius is final; the rest search again further out.
    Returns left_key, *group, right_key, distance_m; ties to the lower key.
    """
    group = group or []
    n_groups = right.select(*group).distinct().count() if group else 1
    todo = left
    found = None
    radius = first_radius_m
    limit = math.pi * EARTH_RADIUS_M
    while True:
        grid = Grid(min(max(radius_degrees(radius), 1e-2), 90.0))
        pairs = feature_pairs_within(todo, right, left_key, right_key, radius, grid)
        dist = pairs.withColumn("distance_m", G.geometry_distance_m(
            "geom_l", "geom_r", F.col("_va_l"), F.col("_sa_l"), F.col("_va_r"), F.col("_sa_r")))
        best = (dist.where(F.col("distance_m") <= F.lit(radius))
                .groupBy(left_key, *group)
                .agg(F.min_by(F.struct(right_key, "distance_m"),
                              F.struct("distance_m", right_key)).alias("m"))
                .select(left_key, *group, f"m.{right_key}", "m.distance_m"))
        if found is not None:
            best = best.join(found.select(left_key, *group), [left_key, *group], "left_anti")
        ensure_checkpoint_dir(best.sparkSession)
        best = best.checkpoint(eager=True)
        found = best if found is None else found.unionByName(best)
        if radius >= limit:
            break
        complete = (found.groupBy(left_key).agg(F.count(F.lit(1)).alias("_n"))
                    .where(F.col("_n") >= F.lit(n_groups)).select(left_key))
        todo = todo.join(complete, left_key, "left_anti").checkpoint(eager=True)
        if todo.isEmpty():
            break
        radius = min(radius * growth, limit)
    return found
