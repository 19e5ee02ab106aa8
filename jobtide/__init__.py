"""Jobtide: Spark jobs that collect, catalog and analyse recurring feeds of job postings."""

__version__ = "0.1.0"
