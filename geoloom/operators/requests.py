"""The service request feed: versions, validation and current state.

A request appears once per status version. Most analytics work on the
current state: for each request_id the version with the greatest updated_at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoloom.functions.grids import valid_point

AGENCIES = ["POL", "SAN", "HOU", "TRN", "PWD", "PRK", "WTR", "BLD"]


def clean_text(c) -> Column:
    """Trimmed, upper-cased text; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def latest_versions(requests: DataFrame, key: str = "request_id",
                    version: str = "updated_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in key and version are identical, so any one of them serves.
    The rank filter lets Spark keep only the top row of each key inside every
    map task (a partial group limit) before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (requests.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def current_requests(requests: DataFrame, valid_only: bool = False,
                     lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Latest versions, optionally restricted to rows with a valid point."""
    cur = latest_versions(requests)
    if valid_only:
        cur = cur.where(valid_point(lon, lat))
    return cur
