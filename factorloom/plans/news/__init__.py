"""Financial news: sentiment, topics and term weights."""
