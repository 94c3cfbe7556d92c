"""Readers for data files and stored uploads, and sinks for results."""
