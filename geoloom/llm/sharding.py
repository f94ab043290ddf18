"""Contiguous shards of near equal size, cut from global prefix sums.

Rows are range-partitioned by key. Each partition's total gives the sum of all
rows before it, so the running sum inside a partition becomes a global one
without gathering rows in one place. A row goes to the shard in whose equal
share of the total its middle lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoloom.llm.storage import staged


def balanced_shards(rows: DataFrame, order_by: list[str], size: str, shards: int) -> DataFrame:
    """``rows`` with columns ``shard`` (from 0) and ``slot`` (gapless from 0).

    Shards are contiguous in the order of ``order_by``, and each differs from an
    equal share of the total ``size`` by at most one row at either end. Null keys
    sort first; rows equal in all ``order_by`` columns keep any order among
    themselves. Null sizes count as 0, and if all sizes are 0 every row goes to
    shard 0. An empty table gives an empty result. Columns of ``rows`` named like
    the new ones are replaced.
    """
    rows = rows.drop("shard", "slot")
    own = {c: f"_row_{i}" for i, c in enumerate(rows.columns)}
    table = staged(
        rows.withColumnsRenamed(own)
        .repartitionByRange(*[own[c] for c in order_by])
        .withColumn("part", F.spark_partition_id()), "ranges")
    amount = F.coalesce(F.col(own[size]).cast("long"), F.lit(0))

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # One row per partition of the table above.
    starts = (table.groupBy("part").agg(F.sum(amount).alias("amount"), F.count("*").alias("n"))
              .select("part",
                      F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("amount_before"),
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
                      F.sum("amount").over(everything).alias("total")))

    here = Window.partitionBy("part").orderBy(*[own[c] for c in order_by])
    running = here.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    twice_middle = 2 * (F.col("amount_before") + F.sum(amount).over(running)) - amount
    placed = (table.join(F.broadcast(starts), "part")
              .withColumn("place", F.col("rows_before") + F.row_number().over(here) - 1)
              .withColumn("shard", F.when(F.col("total") == 0, 0).otherwise(
                  F.least(F.lit(shards - 1), F.floor(
                      twice_middle.cast("decimal(38,0)") * shards / (2 * F.col("total"))))).cast("int")))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return (placed.join(F.broadcast(firsts), "shard")
            .select(*[F.col(v).alias(c) for c, v in own.items()], "shard",
                    (F.col("place") - F.col("first")).alias("slot")))
