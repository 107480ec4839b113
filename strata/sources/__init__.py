"""Readers of landed data and the sinks that publish tables."""
