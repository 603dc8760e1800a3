"""Reusable DataFrame operators used by the loads, reports and streams."""
