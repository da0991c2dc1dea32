"""Structured Streaming jobs that incrementally update tables as records arrive.

Records can arrive weeks late and must not be dropped, so watermarks cannot be used to evict state.
Unbounded state is therefore stored in day-partitioned tables rather than in the state store, and
each micro-batch reads and rewrites only the affected partitions.
"""
