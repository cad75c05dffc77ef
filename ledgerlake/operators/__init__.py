"""Reusable DataFrame transforms for jobs and reports."""
