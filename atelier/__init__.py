"""Lakehouse analytics for a car-body materials business, on Spark."""
