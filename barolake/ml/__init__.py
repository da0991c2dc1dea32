"""Spark ML models trained on the daily report."""
