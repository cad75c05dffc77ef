"""Structured Streaming jobs that keep a store up to date as files land."""
