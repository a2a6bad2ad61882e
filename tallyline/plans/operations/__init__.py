"""Operational queries: consumer lag, partition load, progress metrics and the live update feed."""
