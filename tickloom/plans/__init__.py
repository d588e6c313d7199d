"""Batch jobs and reports. The ``*_sql`` modules hold SQL reference implementations for tests."""
