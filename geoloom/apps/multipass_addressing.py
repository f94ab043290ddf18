"""Verify, geocode by fields and retry as one line; write the result as CSV.

    spark-submit geoloom/apps/multipass_addressing.py --input IN --output OUT
"""

from __future__ import annotations

from geoloom.apps.common import parse, session
from geoloom.plans.addresses import multipass_geocode
from geoloom.sources.tables import write_csv


def main(argv=None) -> None:
    args = parse(__doc__.splitlines()[0], argv=argv)
    spark = session("multipass-addressing")
    write_csv(multipass_geocode(spark, args.input), args.output)


if __name__ == "__main__":
    main()
