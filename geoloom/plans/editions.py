"""The earlier edition of the crime-index layer, delivered as shapefiles, and what changed since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.functions.planar import area_of_edges_m2, edge_numbers, shared_area_of_edges_m2
from geoloom.operators.containment import cover_cells, layer_grid
from geoloom.plans.layers import parsed_layer
from geoloom.sources.shapefile import decode_shapefiles
from geoloom.sources.tables import read_table


def load_shapefile_layer(spark: SparkSession, folder: str) -> DataFrame:
    """All features of the table ``shapefiles``: file, record, attributes, wkt, and why a wkt is missing."""
    return decode_shapefiles(read_table(spark, folder, "shapefiles"))


def _boxes(layer: DataFrame, grid, *keys: str) -> DataFrame:
    """Keys and bounding boxes in every cell that a feature may touch; geometries stay behind."""
    return cover_cells(layer, grid).select(*keys, "_b", "_cell")


def crime_index_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each boundary's composite crime index against the earlier edition, weighted by shared area."""
    new = parsed_layer(spark, folder, "boundaries", "composite_crime_idx")
    old = (load_shapefile_layer(spark, folder).where("c_crime_i is not null and wkt is not null")
           .select("file_name", "record", "c_crime_i", F.explode(F.array(G.parse_wkt(F.col("wkt"))["geom"])).alias("geom"))
           .where("geom is not null"))
    grid = layer_grid(new)
    here = _boxes(new, grid, "code").withColumnRenamed("_b", "b")
    there = _boxes(old, grid, "file_name", "record")
    west, south = F.greatest("b.xmin", "_b.xmin"), F.greatest("b.ymin", "_b.ymin")
    # Boxes that meet share a block of cells; the pair is kept in the first of them.
    pairs = (here.join(there, "_cell")
             .where((west < F.least("b.xmax", "_b.xmax")) & (south < F.least("b.ymax", "_b.ymax"))
                    & (F.col("_cell") == grid.cell(west, south)))
             .select("code", "file_name", "record"))
    shares = (pairs.join(new.select("code", edge_numbers("geom").alias("edges")), "code")
              .join(old.select("file_name", "record", "c_crime_i", edge_numbers("geom").alias("old_edges")),
                    ["file_name", "record"])
              .select("code", "c_crime_i", shared_area_of_edges_m2("edges", "old_edges").alias("shared"))
              .where("shared > 0").groupBy("code")
              .agg((F.sum(F.col("c_crime_i") * F.col("shared")) / F.sum("shared")).alias("mean"),
                   F.min("c_crime_i").alias("least"), F.max("c_crime_i").alias("most"), F.sum("shared").alias("shared")))
    # Rounding must not carry a mean past the values that it averages.
    earlier = F.when(F.col("mean").isNotNull(), F.greatest("least", F.least("most", "mean"))).cast("double")
    return (new.select("code", "composite_crime_idx", area_of_edges_m2(edge_numbers("geom")).alias("area"))
            .join(shares, "code", "left").withColumn("earlier_idx", earlier)
            .select("code", "composite_crime_idx", "earlier_idx",
                    (F.coalesce("shared", F.lit(0.0)) / F.col("area")).alias("covered"),
                    F.try_divide(F.col("composite_crime_idx").cast("double"), "earlier_idx").alias("idx_ratio")))
