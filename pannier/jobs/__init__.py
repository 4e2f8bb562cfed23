"""Batch jobs that read inputs, mine or transform them, and publish the results to storage."""
