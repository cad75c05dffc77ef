"""Models trained on the ledger and the page archive. Training and scoring both run on Spark."""
