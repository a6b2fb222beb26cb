"""Factor research."""
