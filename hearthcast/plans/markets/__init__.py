"""Analyses of home prices in relation to climate and hazards."""
