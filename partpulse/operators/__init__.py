"""Spark operators: periods, rollups, window statistics and the detectors."""
