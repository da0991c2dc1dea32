"""Batch jobs: each reads from storage, applies operators and writes its results back."""
