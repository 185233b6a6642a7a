"""Spark jobs that load, monitor and analyse a feed of solar ejection analyses."""

__version__ = "0.1.0"
