"""Lazy DataFrame definitions of the tables derived from the deliveries. This package writes no output tables."""
