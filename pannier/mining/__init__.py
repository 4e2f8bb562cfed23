"""Frequent itemset mining and the algorithms built on it."""
