"""Read-only reports. Each takes DataFrames, so it can run on either a store or an input folder."""
