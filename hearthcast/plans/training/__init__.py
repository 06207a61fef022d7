"""Training, resuming and tuning the price-change network."""
