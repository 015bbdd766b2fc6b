"""Iterative graph algorithms on edge tables. Each step is staged to shared storage to truncate lineage."""
