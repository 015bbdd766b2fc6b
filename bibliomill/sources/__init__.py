"""Readers and writers for input tables, the publication store, JSON files, databases and scratch space."""
