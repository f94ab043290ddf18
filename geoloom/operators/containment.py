"""Point-in-polygon joins.

Each polygon is copied to the grid cells its bounding box touches; each
point falls in exactly one cell. An equi-join on the cell, a bounding-box
test and then the exact even-odd ray test (inside a shell, not in a hole)
find the containing polygons without comparing every point with every
polygon. The cell size follows the layer: about the median feature extent,
so a typical polygon covers a handful of cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoloom.functions import geometry as G
from geoloom.functions.grids import valid_point
from geoloom.operators.proximity import Grid, sized_side


def median_extent(layer: DataFrame, geom: str = "geom") -> float:
    """Width or height in degrees, whichever is larger, of the layer's median feature; 0 without features."""
    b = G.bounds(geom)
    extent = F.greatest(b["xmax"] - b["xmin"], b["ymax"] - b["ymin"])
    return float(layer.select(F.percentile_approx(extent, 0.5, 1000).alias("m")).first()["m"] or 0.0)


def layer_grid(layer: DataFrame, geom: str = "geom", min_deg: float = 1e-3,
               max_deg: float = 10.0) -> Grid:
    """A grid whose cells are about as wide as the layer's median feature."""
    return Grid(min(max(median_extent(layer, geom) or max_deg, min_deg), max_deg))


def cover_cells(layer: DataFrame, grid: Grid, geom: str = "geom",
                margin_m: float = 0.0) -> DataFrame:
    """The layer with one row per touched cell (``_cell``) and its bounds."""
    b = G.bounds(geom)
    with_b = layer.withColumn("_b", b)
    return with_b.withColumn("_cell", F.explode(grid.box_cover(
        F.col("_b.xmin"), F.col("_b.ymin"), F.col("_b.xmax"), F.col("_b.ymax"), margin_m)))


def contains_join(points: DataFrame, layer: DataFrame, x: str, y: str,
                  geom: str = "geom", how: str = "inner",
                  grid: Grid | None = None) -> DataFrame:
    """Pairs of a point and a polygon feature of ``layer`` holding it.

    ``how="left"`` keeps every point, those in no polygon (or without a
    valid point) once with nulls. Column names of the sides must not clash;
    the result carries every column of both sides except ``geom``.
    """
    grid = grid or layer_grid(layer, geom)
    cover = sized_side(cover_cells(layer.where(F.col(geom).isNotNull()), grid, geom), geom)
    px, py = F.col(x), F.col(y)
    binned = points.withColumn("_pcell", grid.cell(px, py))
    inside_box = (px >= F.col("_b.xmin")) & (px <= F.col("_b.xmax")) \
        & (py >= F.col("_b.ymin")) & (py <= F.col("_b.ymax"))
    cond = (binned["_pcell"] == cover["_cell"]) & inside_box & G.contains_point(F.col(geom), px, py)
    if how == "inner":
        out = binned.join(cover, cond, "inner")
        return out.drop("_pcell", "_cell", "_b", geom)
    if how != "left":
        raise ValueError("how must be 'inner' or 'left'")
    has_cell = F.col("_pcell").isNotNull()
    matched = binned.where(has_cell).join(cover, cond, "left")
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in cover.schema.fields]
    lone = binned.where(~has_cell).select("*", *nulls)
    return matched.unionByName(lone).drop("_pcell", "_cell", "_b", geom)


def spatial_search(points: DataFrame, layer: DataFrame, x: str, y: str, accept: Column,
                   fields: list[str], schema: T.StructType, geom: str = "geom") -> DataFrame:
    """Points with ``fields`` of every layer feature that ``accept`` takes.

    ``accept`` is a condition on columns of both sides. It is asked only about features
    whose bounding box holds the point; equalities in it become keys of the join. The
    fields are cast to the types of ``schema`` and named as there, in the same order.
    Column names of the sides must not clash. Points without a match are dropped.
    """
    if len(fields) != len(schema.fields):
        raise ValueError("schema must have one field for each of fields")
    grid = layer_grid(layer, geom)
    cover = sized_side(cover_cells(layer.where(F.col(geom).isNotNull()), grid, geom), geom)
    binned = points.withColumn("_pcell", grid.cell(F.col(x), F.col(y)))
    in_box = (F.col(x).between(F.col("_b.xmin"), F.col("_b.xmax"))
              & F.col(y).between(F.col("_b.ymin"), F.col("_b.ymax")))
    found = binned.join(cover, (F.col("_pcell") == F.col("_cell")) & in_box & accept)
    return found.select(*points.columns, *(F.col(name).cast(field.dataType).alias(field.name)
                                           for name, field in zip(fields, schema.fields)))


def valid_points(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.where(valid_point(x, y))
