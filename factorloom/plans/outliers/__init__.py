"""Outlier bounds and the datasets that are cleaned with them."""
