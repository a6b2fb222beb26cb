"""Building and maintaining the stock panel."""
