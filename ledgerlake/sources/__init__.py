"""Readers and writers for input tables, the store, saved pages and dumps."""
