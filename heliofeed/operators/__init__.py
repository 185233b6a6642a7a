"""Reusable DataFrame transformations used to build jobs and reports."""
