"""Outage, availability and latency analytics over network probe logs, on Spark."""

__version__ = "0.1.0"
