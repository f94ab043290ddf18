"""Batch applications for spark-submit: each takes input and output locations.

Run one with ``spark-submit --py-files geoloom.zip -m`` style launchers or
``python -m geoloom.apps.<name> --input DIR --output PATH``.
"""
