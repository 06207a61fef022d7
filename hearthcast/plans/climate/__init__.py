"""Climate summaries, trends and similarity between counties."""
