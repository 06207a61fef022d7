"""Feature preparation, training and inference for price change models."""
