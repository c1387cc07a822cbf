"""Learn thresholds, weights, blocking rules and a pair classifier from data."""
