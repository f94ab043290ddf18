"""Pairs of places and address points within 500 feet, as Parquet.

    spark-submit geoloom/apps/nearby_places.py --input IN --output OUT [--radius-ft 500]
"""

from __future__ import annotations

from geoloom.apps.common import parse, session
from geoloom.plans.proximity import nearby_places_enrichment
from geoloom.sources.tables import write_parquet


def main(argv=None) -> None:
    args = parse(__doc__.splitlines()[0],
                 [("--radius-ft", {"type": float, "default": 500.0})], argv)
    spark = session("nearby-places")
    write_parquet(nearby_places_enrichment(spark, args.input, args.radius_ft), args.output)


if __name__ == "__main__":
    main()
