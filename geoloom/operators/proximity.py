"""Distance joins between point tables.

Both sides are binned into a grid of square cells about as wide as the
search radius. Every probe point falls in exactly one cell; every point of
the replicated side is copied to each cell its search circle touches
(latitude span r/R, longitude span asin(sin(r/R) / cos(lat)), wrapping at
180 degrees and taking every column when the circle holds a pole). An
equi-join on the cell then meets each pair within the radius exactly once,
with no distinct step, and a haversine filter keeps the true pairs.

The join shuffles both sides by cell. The copied side is never broadcast:
Spark estimates its size from the table before it is copied, and such a
table would have to pass whole through the driver. Skew-join handling splits a hot cell
(one building holding many rows). Extra equality keys (agency, name, time
bucket) join alongside the cell so that hot places spread over many keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoloom.functions.geometry import vertex_count
from geoloom.functions.grids import bound, valid_point
from geoloom.session import ensure_checkpoint_dir
from geoloom.functions.sphere import (EARTH_RADIUS_M, haversine_m,
                                      lon_half_span_deg, radius_degrees)

CELL = "_cell"


# Largest layer-side table (bytes after copying features to cells) that is
# broadcast; beyond it the join shuffles both sides by cell.
BROADCAST_MAX_BYTES = 64 << 20


def sized_side(df: DataFrame, geom: str, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``df`` only when its measured size is at most ``max_bytes``.

    Otherwise ask for a shuffled join, so that a large side is never broadcast on an
    estimate that ignores exploded rows. A vertex counts for 400 bytes, which covers
    its coordinates and the prepared arc that starts there; a row's other columns for 1,000.
    """
    size = df.agg(F.sum(F.lit(1000) + F.lit(400) * vertex_count(geom)).alias("bytes")).first()["bytes"]
    return F.broadcast(df) if (size or 0) <= max_bytes else df.hint("merge")


class Grid:
    """A square grid of ``size`` degrees over the whole earth."""

    def __init__(self, size_deg: float):
        self.size = float(size_deg)
        self.rows = int(math.ceil(180.0 / self.size))
        # Whole columns around the earth, so that the last one touches the first.
        self.cols = max(1, int(math.floor(360.0 / self.size)))
        self.width = 360.0 / self.cols

    @classmethod
    def for_radius(cls, radius_m: float, min_size_deg: float = 1e-4) -> "Grid":
        return cls(max(radius_degrees(radius_m), min_size_deg))

    def _row(self, lat: Column) -> Column:
        r = F.floor((lat + F.lit(90.0)) / F.lit(self.size))
        return F.least(F.greatest(r, F.lit(0)), F.lit(self.rows - 1))

    def _col(self, lon: Column) -> Column:
        c = F.floor((lon + F.lit(180.0)) / F.lit(self.width))
        return F.least(F.greatest(c, F.lit(0)), F.lit(self.cols - 1))

    def cell(self, lon: Column, lat: Column) -> Column:
        """The one cell holding a point (long), null for an invalid point."""
        return F.when(valid_point(lon, lat),
                      self._row(lat) * F.lit(self.cols) + self._col(lon))

    def cover(self, lon: Column, lat: Column, radius_m: float) -> Column:
        """Every cell that a circle of ``radius_m`` around the point touches."""
        dlat = radius_degrees(radius_m)
        cells = self._block(lat - F.lit(dlat), lat + F.lit(dlat), lon, lon, lon_half_span_deg(lat, radius_m))
        return F.when(valid_point(lon, lat), cells)

    def box_cover(self, xmin: Column, ymin: Column, xmax: Column, ymax: Column,
                  margin_m: float = 0.0) -> Column:
        """Cells touched by a lon/lat box grown by ``margin_m`` on every side."""
        dlat = radius_degrees(margin_m)
        far_lat = F.greatest(F.abs(ymin), F.abs(ymax))
        dlon = lon_half_span_deg(far_lat, margin_m) if margin_m > 0 else F.lit(0.0)
        return self._block(ymin - F.lit(dlat), ymax + F.lit(dlat), xmin, xmax, dlon)

    def _block(self, south: Column, north: Column, west: Column, east: Column, dlon: Column) -> Column:
        """Cells from ``south`` to ``north`` and from ``dlon`` west of ``west`` to as far east of ``east``.

        A block as wide as the earth has every column once. Its columns are counted from the
        row's own values: a constant list of them would lie in the plan, with millions of entries.
        """
        def column(lon):
            return F.floor((lon + F.lit(180.0)) / F.lit(self.width))

        def cells(b):
            every = (b["dlon"] >= F.lit(180.0)) | (b["c1"] - b["c0"] >= F.lit(self.cols - 1))
            first = F.when(every, F.lit(0).cast("long")).otherwise(b["c0"])
            last = F.when(every, F.lit(self.cols - 1).cast("long")).otherwise(b["c1"])
            return bound(F.transform(F.sequence(first, last), lambda c: F.pmod(c, F.lit(self.cols))),
                         lambda cols: F.flatten(F.transform(F.sequence(b["r0"], b["r1"]), lambda r: F.transform(
                             cols, lambda c: r * F.lit(self.cols) + c))))
        return bound(dlon, lambda d: bound(F.struct(
            d.alias("dlon"), column(west - d).alias("c0"), column(east + d).alias("c1"),
            self._row(south).alias("r0"), self._row(north).alias("r1")), cells))


def distance_join(probe: DataFrame, other: DataFrame, radius_m: float,
                  probe_xy: tuple[str, str], other_xy: tuple[str, str],
                  distance_col: str = "distance_m", how: str = "inner",
                  extra_keys: list[tuple[str, str]] | None = None,
                  grid: Grid | None = None) -> DataFrame:
    """All pairs of a ``probe`` row and an ``other`` row within ``radius_m``.

    ``other`` is the replicated side; pass the smaller table there. Column
    names of the two sides must not clash. With ``how="left"`` every probe
    row is kept, unmatched ones (including those without a valid point)
    with nulls. ``extra_keys`` are (probe column, other column) pairs that
    must be equal as well. The radius is inclusive.
    """
    if radius_m < 0:
        raise ValueError("radius must not be negative")
    grid = grid or Grid.for_radius(radius_m)
    px, py = (F.col(c) for c in probe_xy)
    ox, oy = (F.col(c) for c in other_xy)
    p_cell, o_cell = "_pcell", "_ocell"
    probe_binned = probe.withColumn(p_cell, grid.cell(px, py))
    other_binned = (other.where(valid_point(ox, oy))
                    .withColumn(o_cell, F.explode(grid.cover(ox, oy, radius_m))).hint("merge"))
    dist = haversine_m(px, py, ox, oy)
    cond = probe_binned[p_cell] == other_binned[o_cell]
    for pk, ok in extra_keys or []:
        cond = cond & (probe_binned[pk] == other_binned[ok])
    if how == "inner":
        joined = probe_binned.join(other_binned, cond, "inner")
        return (joined.withColumn(distance_col, dist)
                .where(F.col(distance_col) <= F.lit(radius_m))
                .drop(p_cell, o_cell))
    if how != "left":
        raise ValueError("how must be 'inner' or 'left'")
    # Rows without a cell cannot match; keep them out of the shuffle so that
    # they do not gather in the partition of the null key.
    has_cell = probe_binned[p_cell].isNotNull()
    cond = cond & (dist <= F.lit(radius_m))
    matched = (probe_binned.where(has_cell).join(other_binned, cond, "left")
               .withColumn(distance_col, F.when(F.col(o_cell).isNotNull(), dist)))
    others = [F.lit(None).cast(f.dataType).alias(f.name)
              for f in other_binned.schema.fields]
    lone = probe_binned.where(~has_cell).select(
        "*", *others, F.lit(None).cast("double").alias(distance_col))
    return matched.unionByName(lone).drop(p_cell, o_cell)


def nearest(pairs: DataFrame, key: list[str], order: list[Column], k: int,
            rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each ``key`` by ``order``, numbered from 1.

    Filtering on the row number lets Spark cut each group to ``k`` rows inside
    every task before the shuffle.
    """
    from pyspark.sql import Window
    w = Window.partitionBy(*key).orderBy(*order)
    return pairs.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def nearest_in_rounds(points: DataFrame, key: str, k: int, radius_m: float,
                      search: Callable[[DataFrame, float], DataFrame], growth: float = 4.0, rounds: int = 6) -> DataFrame:
    """The ``k`` nearest partners within ``radius_m`` of each point, found in widening rounds.

    ``search(points, radius)`` gives the nearest partners within a radius, at most ``k`` for each
    ``key``, numbered by ``rank``. A point with ``k`` partners within a round's radius is done, since
    all others are further away. So a point is compared with what lies around it, however much lies
    within the full radius. Points without any partner in reach are left out.
    """
    ensure_checkpoint_dir(points.sparkSession)
    todo, found = points, None
    for n in reversed(range(rounds)):
        best = search(todo, radius_m / growth ** n).checkpoint(eager=True)
        full = best.where(F.col("rank") == k).select(key).hint("merge")
        done = best.join(full, key, "left_semi") if n else best
        found = done if found is None else found.unionByName(done)
        if n:
            todo = todo.join(full, key, "left_anti").checkpoint(eager=True)
            if todo.isEmpty():
                break
    return found


def nearest_over_all(probe: DataFrame, other: DataFrame, probe_key: str,
                     probe_xy: tuple[str, str], other_xy: tuple[str, str],
                     first_radius_m: float = 500.0, growth: float = 4.0,
                     distance_col: str = "distance_m") -> DataFrame:
    """Distance from every valid probe point to its nearest ``other`` point.

    Searches in widening rounds: probe rows that found a partner within the
    current radius are done, the rest search again with a radius ``growth``
    times larger, until half the earth's circumference. Each round is one
    distance join over the rows still open, so isolated points never force
    the dense ones into a huge radius. Returns (probe_key, distance_col).
    """
    todo = probe.where(valid_point(*probe_xy)).select(probe_key, *probe_xy)
    other = other.where(valid_point(*other_xy)).select(*other_xy)
    found = None
    radius = first_radius_m
    limit = math.pi * EARTH_RADIUS_M
    while True:
        pairs = distance_join(todo, other, radius, probe_xy, other_xy, distance_col)
        best = pairs.groupBy(probe_key).agg(F.min(distance_col).alias(distance_col))
        found = best if found is None else found.unionByName(best)
        if radius >= limit:
            break
        todo = todo.join(best.select(probe_key), probe_key, "left_anti")
        # A reliable checkpoint in the shared folder cuts each round's lineage.
        ensure_checkpoint_dir(todo.sparkSession)
        todo = todo.checkpoint(eager=True)
        if todo.isEmpty():
            break
        radius = min(radius * growth, limit)
    return found
