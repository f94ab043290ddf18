"""Argument handling shared by the batch applications."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from geoloom.session import build_session


def parse(description: str, extra: list[tuple[str, dict]] | None = None, argv=None):
    ap = argparse.ArgumentParser(description=description)
    ap.add_argument("--input", required=True, help="folder holding the input tables")
    ap.add_argument("--output", required=True, help="location of the result")
    for name, kw in extra or []:
        ap.add_argument(name, **kw)
    return ap.parse_args(argv)


def session(name: str) -> SparkSession:
    return build_session(name)
