"""DataFrame operators, each keyed by site and instrument."""
