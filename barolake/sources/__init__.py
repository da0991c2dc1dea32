"""Readers and writers for the data lake layers, billing exports and remote services."""
