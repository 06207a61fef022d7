"""Preparing model inputs from the panel."""
