"""Predictive models trained on baskets and their patterns."""
