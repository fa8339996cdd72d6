"""Query plans: the analysis stages, written once and reused, and the named queries."""
