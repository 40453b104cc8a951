"""Structured Streaming versions of the loads, reports and workflows."""
