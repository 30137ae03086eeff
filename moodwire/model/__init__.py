"""Sentiment models: the stored hashed-token linear model and Spark ML training."""
