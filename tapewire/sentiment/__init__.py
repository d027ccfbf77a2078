"""Headline sentiment analysis: pluggable classifiers, the keyed store and model training."""
