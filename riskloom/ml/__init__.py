"""Fraud model: labels, training rows, split, weights, training, scoring and metrics."""
