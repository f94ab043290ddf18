"""Validate the request feed: clean versions and a quarantine, both as Parquet.

    spark-submit geoloom/apps/request_ingest.py --input IN --output OUT
writes OUT/clean and OUT/quarantine.
"""

from __future__ import annotations

from geoloom.apps.common import parse, session
from geoloom.plans.requests import validate_requests
from geoloom.sources.tables import read_table, write_parquet


def main(argv=None) -> None:
    args = parse(__doc__.splitlines()[0], argv=argv)
    spark = session("request-ingest")
    clean, quarantine = validate_requests(read_table(spark, args.input, "service_requests"))
    write_parquet(quarantine, f"{args.output}/quarantine")
    write_parquet(clean, f"{args.output}/clean")


if __name__ == "__main__":
    main()
