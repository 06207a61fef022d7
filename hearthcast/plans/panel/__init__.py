"""Jobs that build and write the feature panel and its components."""
