"""Union of the polygons of each group, without gathering a group anywhere.

Every polygon is compared with each neighbour of its group alone. A comparison tells which
stretches of which edges vanish; what no neighbour hides is the outline of the union. Each
piece of outline is then linked to the one that follows it, and linked pieces are rings.

Where pieces of several rings meet in a point, the next piece is first the one most to the
left: that walks around one connected area, so areas that touch in a point stay separate.
Inside each walk, the piece most to the right then parts holes from the shell they touch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoloom.functions import edges as E
from geoloom.functions.geometry import _edge_excess
from geoloom.functions.planar import planar_segments
from geoloom.functions.sphere import EARTH_RADIUS_M
from geoloom.operators.components import connected_components
from geoloom.operators.relations import _edges, _with_edges, box_pairs
from geoloom.session import ensure_checkpoint_dir
from geoloom.sources.shapefile import group_rings, polygons_wkt

STRETCH = "edge int, start double, ax double, ay double, end double, bx double, by double"


def _hidden_stretches(members: DataFrame, key: str) -> DataFrame:
    """Stretches of each polygon's edges that vanish in the union with one neighbour."""
    others = members.select(F.col(key).alias("_other"), "geom", F.col("_group").alias("_group_r"))
    pairs = box_pairs(members, others, key, "_other", alike=("_group", "_group_r")).where(F.col(key) != F.col("_other"))
    pairs = _with_edges(pairs, members, others, key, "_other")
    columns = T.StructType.fromDDL(STRETCH)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for mine, other, a, m, b, n in zip(batch[key], batch["_other"], batch["edges_l"], batch["rings_l"],
                                               batch["edges_r"], batch["rings_r"]):
                gone = E.hidden(_edges(a)[:m], _edges(b)[:n], keep_along=mine < other)
                if len(gone.edge):
                    yield pd.DataFrame(dict(zip([key, *columns.names], (
                        mine, gone.edge.astype(np.int32), gone.start, *gone.at[:, :2].T, gone.end, *gone.at[:, 2:].T))))
    return pairs.mapInPandas(compare, T.StructType([members.schema[key], *columns]))


def outline(layer: DataFrame, key: str, group: str) -> DataFrame:
    """The outline of each group's union, piece by piece.

    ``layer`` has polygons in ``geom``, a unique ``key`` and ``group``; null is a group of its
    own. Returns group, piece, ax, ay, bx, by (the area lies on the left), walk (the connected
    area's outline that the piece belongs to) and ring (the simple ring in it).
    """
    ensure_checkpoint_dir(layer.sparkSession)
    members = layer.select(key, "geom", F.col(group).alias("_group")).where(F.size("geom.polygons") > 0)
    edge = members.select(key, F.posexplode(planar_segments("geom")).alias("edge", "s"))
    ends = edge.select(key, "edge", F.explode(F.array(*(F.struct(
        F.lit(at).alias("start"), F.col(f"s.{x}").alias("ax"), F.col(f"s.{y}").alias("ay"), F.lit(at).alias("end"),
        F.col(f"s.{x}").alias("bx"), F.col(f"s.{y}").alias("by")) for at, x, y in ((0.0, "ax", "ay"), (1.0, "bx", "by"))
    ))).alias("p")).select(key, "edge", "p.*")
    before = W.partitionBy(key, "edge").orderBy("start", "end").rowsBetween(W.unboundedPreceding, -1)
    gaps = (ends.unionByName(_hidden_stretches(members, key))
            .withColumn("last", F.max(F.struct("end", "bx", "by")).over(before)).where("last.end < start")
            .select(key, F.col("last.bx").alias("ax"), F.col("last.by").alias("ay"),
                    F.col("ax").alias("bx"), F.col("ay").alias("by"))
            .where(F.greatest(F.abs(F.col("ax") - F.col("bx")), F.abs(F.col("ay") - F.col("by"))) > 2 * E.SAME))
    # Numbers given to rows hold only once the rows are written.
    pieces = (gaps.join(members.select(key, "_group").distinct(), key).drop(key)
              .withColumn("piece", F.monotonically_increasing_id()).checkpoint())
    walks = _linked(pieces.withColumn("walk", F.lit(0)), leftmost=True).withColumnRenamed("component", "walk")
    walked = pieces.join(walks, "piece").checkpoint()
    crossed = (walked.groupBy("walk", *_place("ax", "ay")).count().where("count > 1").select("walk").distinct())
    rings = _linked(walked.join(crossed, "walk", "left_semi"), leftmost=False)
    return (walked.join(rings, "piece", "left")
            .select(F.col("_group").alias(group), "piece", "ax", "ay", "bx", "by", "walk",
                    F.coalesce("component", "walk").alias("ring")))


def union_shapes(layer: DataFrame, key: str, group: str) -> DataFrame:
    """The union of each group's polygons as WKT: group, wkt. One shape must fit in a row."""
    def shape(pieces: pd.DataFrame) -> pd.DataFrame:
        rings = []
        for _, ring in pieces.groupby("ring"):
            start, end = (np.round(ring[list(c)].to_numpy() * 1e9).astype(np.int64) for c in (("ax", "ay"), ("bx", "by")))
            follows = {tuple(at): i for i, at in enumerate(start.tolist())}
            chain, at = [], 0
            while at is not None and len(chain) < len(ring):
                chain.append(at)
                at = follows.get(tuple(end[at].tolist()))
            corners = [(float(x), float(y)) for x, y in ring[["ax", "ay"]].to_numpy()[chain]]
            # Shells and holes are told apart by their direction, which is the other way round in shapefiles.
            rings.append([*corners, corners[0]][::-1])
        return pd.DataFrame({group: pieces[group].iloc[:1], "wkt": [polygons_wkt(group_rings(rings))]})
    pieces = outline(layer, key, group)
    return pieces.groupBy(group).applyInPandas(shape, T.StructType([pieces.schema[group], T.StructField("wkt", T.StringType())]))


def _place(x: str, y: str) -> list[Column]:
    """A point to nine decimals, so that rounding does not part what belongs together."""
    return [F.round(F.col(c) * 1e9).cast("long").alias(f"_{n}") for n, c in (("x", x), ("y", y))]


def _linked(pieces: DataFrame, leftmost: bool) -> DataFrame:
    """(piece, component) of pieces that follow each other within a group and walk."""
    come = pieces.select("piece", "_group", "walk", *_place("bx", "by"),
                         F.atan2(F.col("ay") - F.col("by"), F.col("ax") - F.col("bx")).alias("back"))
    go = pieces.select(F.col("piece").alias("next"), F.col("_group").alias("_group_n"), F.col("walk").alias("walk_n"),
                       *(c.alias(f"{n}_n") for c, n in zip(_place("ax", "ay"), ("_x", "_y"))),
                       F.atan2(F.col("by") - F.col("ay"), F.col("bx") - F.col("ax")).alias("onward"))
    meet = ((F.col("_x") == F.col("_x_n")) & (F.col("_y") == F.col("_y_n")) & (F.col("walk") == F.col("walk_n"))
            & F.col("_group").eqNullSafe(F.col("_group_n")))
    # Clockwise from the way back, the first piece is the one most to the left.
    turn = F.pmod(F.col("back") - F.col("onward"), F.lit(2 * math.pi))
    pick = F.min_by if leftmost else F.max_by
    links = come.join(go, meet).groupBy("piece").agg(pick("next", turn).alias("next"))
    return connected_components(pieces, links, "piece", "piece", "next")


def dissolve(layer: DataFrame, key: str, group: str) -> DataFrame:
    """Union of the polygons of each group: group, parts, holes, area_sq_km.

    Parts that touch only in points are counted separately; a hole may touch its shell.
    """
    # Against the equator, an outline with its area on the left adds up to that area.
    excess = -_edge_excess(F.array("ax", "ay"), F.array("bx", "by"))
    rings = (outline(layer, key, group).withColumn("area", excess).groupBy(group, "walk", "ring")
             .agg(F.sum("area").alias("area")))
    walks = rings.groupBy(group, "walk").agg(F.sum("area").alias("area"), F.count_if(F.col("area") < 0).alias("holes"))
    return walks.groupBy(group).agg(
        F.count_if(F.col("area") > 0).cast("int").alias("parts"), F.sum("holes").cast("int").alias("holes"),
        (F.sum("area") * F.lit(EARTH_RADIUS_M ** 2 / 1e6)).alias("area_sq_km"))
