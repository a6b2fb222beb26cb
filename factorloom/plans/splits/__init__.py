"""Train, validation and test periods."""
