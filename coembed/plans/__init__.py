"""Execution strategies for joins, iteration and sorting that scale to large, skewed tables."""
