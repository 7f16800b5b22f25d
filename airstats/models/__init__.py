"""Prediction, forecasting and pattern detection models for flight records."""
