"""Generic DataFrame operators: cleaning, lookups, indicators, quality, metrics."""
