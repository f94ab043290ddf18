"""Connected components of a graph held as an edge table.

Two steps alternate until nothing changes. Both link vertices to the least
vertex in their neighbourhood: the first the greater neighbours, the second the
smaller ones and the vertex itself. Edges only ever connect vertices of one
component, and in the end every vertex is linked to the least of its component.
The number of rounds grows with the logarithm of the longest chain. Each round's
edges are checkpointed in the shared checkpoint folder, which keeps plans short
and lets a lost executor's work be recomputed from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.session import ensure_checkpoint_dir


def _link_greater(edges: DataFrame) -> DataFrame:
    """Every vertex links its greater neighbours to the least vertex it sees."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("least"))
    return (both.join(least, "u").where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct())


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Every vertex links itself and its smaller neighbours to the least of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    met = edges.join(least, "u").where("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return met.unionByName(least.withColumnRenamed("least", "v")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, vid: str = "id",
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """(id, component) where component is the least vertex id of its component.

    ``vertices`` has column ``vid``; ``edges`` has ``src`` and ``dst`` (either
    direction is enough). Vertex ids must be comparable (strings, numbers).
    """
    ensure_checkpoint_dir(vertices.sparkSession)
    links = (edges.where(F.col(src) != F.col(dst))
             .select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v"))
             .distinct().checkpoint())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        links = _link_smaller(_link_greater(links)).checkpoint()
    ids = vertices.select(F.col(vid)).distinct()
    return (ids.join(links, ids[vid] == links["u"], "left")
            .select(ids[vid], F.coalesce("v", ids[vid]).alias("component")))
