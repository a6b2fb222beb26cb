"""Evaluation and comparison of return forecasts."""
