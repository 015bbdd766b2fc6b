"""Spark jobs for scientific-publication metadata: from stored web pages to a store, reports and a warehouse."""

__version__ = "0.1.0"
