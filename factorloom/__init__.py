"""Panel preparation, forecast evaluation, backtesting and financial modelling on Apache Spark."""

__version__ = "0.1.0"
