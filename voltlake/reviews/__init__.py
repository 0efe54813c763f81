"""Term frequency and sentiment analysis of customer reviews."""
