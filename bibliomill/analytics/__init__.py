"""Bibliometrics over the store: topics, authors, citations, sketches and text similarity."""
