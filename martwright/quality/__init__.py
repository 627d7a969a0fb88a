"""Declarative data tests, column documentation and profiling for any table."""
