"""DataFrame transformations with configurable thresholds."""
