"""Data-quality reports on the sources and the panel."""
