"""Runnable jobs: each takes a SparkSession and paths and returns a DataFrame."""
