"""Merging the update feeds into stored tables."""
