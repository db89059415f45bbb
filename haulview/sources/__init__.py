"""Storage layer: source tables, target tables and scratch space."""
