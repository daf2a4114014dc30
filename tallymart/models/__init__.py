"""Forecasting and anomaly detection models that are learned from history rather than configured."""
