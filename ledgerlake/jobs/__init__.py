"""Batch jobs that write to a store."""
