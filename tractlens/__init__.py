"""Spark analytics for property transfers: party classification, ownership chains,
neighborhood profiles and price-gap models computed from distributed aggregates."""

__version__ = "0.1.0"
