"""Operators that build gene, disease and variant networks and run random walks with restart on them."""
