"""Retail price indices on Spark: from shop quotes and price files to published series."""
