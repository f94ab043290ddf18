"""geoloom: location analytics and address matching as Spark jobs.

Layers, point tables and address tables are plain DataFrames. Grid binning,
spatial joins, measurement, overlay and address matching are expressed with
Spark SQL expressions, joins, windows and aggregates so that Catalyst plans
them and the work spreads over the cluster.
"""

__version__ = "0.1.0"
