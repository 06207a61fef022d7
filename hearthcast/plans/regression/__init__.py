"""Baselines, challengers and effect estimates."""
