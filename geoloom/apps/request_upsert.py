"""Merge the request feed into a versioned current-state table.

    spark-submit geoloom/apps/request_upsert.py --input IN --output TABLE

TABLE holds snapshots v00001, v00002, ...; each run reads the newest
complete snapshot, merges the feed and writes the next one. Re-running on
input already merged writes an identical snapshot.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from geoloom.apps.common import parse, session
from geoloom.plans.requests import merge_current_state
from geoloom.sources.tables import read_table


def _snapshots(spark: SparkSession, table: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    done = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            done.append(name)
    return sorted(done)


def read_state(spark: SparkSession, table: str):
    snaps = _snapshots(spark, table)
    return spark.read.parquet(f"{table}/{snaps[-1]}") if snaps else None


def main(argv=None) -> None:
    args = parse(__doc__.splitlines()[0], argv=argv)
    spark = session("request-upsert")
    snaps = _snapshots(spark, args.output)
    current = spark.read.parquet(f"{args.output}/{snaps[-1]}") if snaps else None
    merged = merge_current_state(current, read_table(spark, args.input, "service_requests"))
    nxt = int(snaps[-1][1:]) + 1 if snaps else 1
    merged.write.mode("overwrite").parquet(f"{args.output}/v{nxt:05d}")


if __name__ == "__main__":
    main()
