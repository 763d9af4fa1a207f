"""Fraud models: training, storage, and the scorers that serve them."""
