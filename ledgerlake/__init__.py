"""ledgerlake: build a typed, deduplicated insider trade ledger from page snapshots with Spark."""
