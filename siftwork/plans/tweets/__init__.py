"""Term and sentiment analysis of positive and negative tweets."""
