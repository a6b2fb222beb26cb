"""Model training. Fitted models include their feature preprocessing and can be applied to raw rows."""
