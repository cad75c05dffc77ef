"""What the jobs should give, worked out row by row in plain Python and with no code of theirs."""
