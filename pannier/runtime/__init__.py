"""Session setup, tuning settings and shared scratch storage."""
