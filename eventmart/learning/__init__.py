"""Forecasting and ML models for the event mart. Each is trained in Spark on its full input."""
