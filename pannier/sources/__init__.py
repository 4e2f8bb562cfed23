"""Readers and writers: input tables, basket and pattern text files, and stored tables."""
