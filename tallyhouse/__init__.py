"""Tallyhouse maintains a marketplace's order warehouse and monthly reports on Spark."""

__version__ = "0.1.0"
