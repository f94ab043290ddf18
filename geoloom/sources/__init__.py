"""Readers for point tables, layers and address tables."""
