"""Analytical reports on approaches: objects, miss distances, frequency and hazard status."""
