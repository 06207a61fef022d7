"""Ingestion of raw CSV deliveries into typed tables."""
