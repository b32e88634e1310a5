"""Column-level building blocks: parsing, derived features, quantiles, positions."""
