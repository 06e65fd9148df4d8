"""Models for forecasting, lifecycle patterns, trend similarity, answer probability and tag embeddings."""
