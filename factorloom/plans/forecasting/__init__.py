"""Stock return forecasting models."""
