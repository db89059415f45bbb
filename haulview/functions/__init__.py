"""Schema-agnostic scalar and aggregate column expressions."""
