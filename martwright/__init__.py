"""Martwright: staging views, marts, keyed snapshot refreshes and data tests as Spark jobs."""

__version__ = "0.2.0"
