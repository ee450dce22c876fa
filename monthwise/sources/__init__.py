"""Readers and writers for the raw monthly tables, the feature table, scores and models."""
