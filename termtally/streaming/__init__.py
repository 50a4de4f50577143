"""Structured Streaming jobs that keep models, predictions and metrics up to date."""
