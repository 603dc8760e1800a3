"""Loads, refreshes, incremental merges and reports composed from the operators."""
