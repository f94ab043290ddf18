"""Current service requests per geohash-7 cell and agency, written as Parquet.

    spark-submit geoloom/apps/geohash_aggregation.py --input IN --output OUT
"""

from __future__ import annotations

from geoloom.apps.common import parse, session
from geoloom.plans.requests import geohash_agency_counts
from geoloom.sources.tables import write_parquet


def main(argv=None) -> None:
    args = parse(__doc__.splitlines()[0], argv=argv)
    spark = session("geohash-aggregation")
    write_parquet(geohash_agency_counts(spark, args.input), args.output)


if __name__ == "__main__":
    main()
