"""Spark pipelines to validate, encode, score, quarantine, store and analyse card payments."""

__version__ = "0.1.0"
