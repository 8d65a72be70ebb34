"""Readers for the source feeds and writers for results."""
