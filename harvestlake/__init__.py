"""Spark jobs that load, validate, model and analyse weekly commodity export reports."""

__version__ = "0.1.0"
