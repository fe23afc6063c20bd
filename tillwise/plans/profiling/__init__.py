"""Profiling reports on the raw tables as loaded, including duplicates and invalid values."""
