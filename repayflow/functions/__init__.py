"""Column expressions: time arithmetic, ratios, tolerant text parsing."""
