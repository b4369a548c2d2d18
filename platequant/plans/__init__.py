"""Execution strategies for grouped and ordered computations on skewed data."""
