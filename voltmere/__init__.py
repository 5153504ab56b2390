"""Spark jobs that clean, store, profile and analyse smartphone battery telemetry."""

__version__ = "0.1.0"
