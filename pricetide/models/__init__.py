"""Estimates and fitted models built on clean quotes and index series."""
