"""Scoring with saved networks and explaining their predictions."""
