"""DataFrame transformations parameterised by column names."""
