"""Rerunnable jobs composed from operators, sources and tables."""
