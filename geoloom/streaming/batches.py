"""A table written one micro-batch at a time.

Each micro-batch writes its rows to its own folder, named by batch id, with
overwrite. A batch replayed after a failure rewrites the same folder, so the
sink is idempotent and, with the stream's checkpoint, exactly-once. Readers
combine the folders (latest version per key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every batch's rows with a ``batch_id`` column (partition discovery)."""
    return spark.read.parquet(root)


def latest_by_batch(df: DataFrame, key: list[str]) -> DataFrame:
    """For each key, the row of the highest batch_id."""
    w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch_id")
