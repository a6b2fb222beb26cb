"""Row-level expressions. None requires a shuffle, so they also work on streaming DataFrames."""
