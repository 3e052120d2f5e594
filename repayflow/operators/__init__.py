"""Generic DataFrame operators: sequences, as-of links, splits, dedup, ordering."""
