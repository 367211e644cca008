"""Reusable DataFrame operators: counts, rankings, curves, features and the model."""
