"""Portfolio construction and backtesting."""
