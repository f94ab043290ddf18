"""Crime-index values of the containing boundary for every address point, as Parquet.

    spark-submit geoloom/apps/boundary_enrichment.py --input IN --output OUT
"""

from __future__ import annotations

from geoloom.apps.common import parse, session
from geoloom.plans.enrichment import boundary_enrichment
from geoloom.sources.tables import write_parquet


def main(argv=None) -> None:
    args = parse(__doc__.splitlines()[0], argv=argv)
    spark = session("boundary-enrichment")
    write_parquet(boundary_enrichment(spark, args.input), args.output)


if __name__ == "__main__":
    main()
