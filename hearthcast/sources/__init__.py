"""Readers for source data and writers for output tables."""
