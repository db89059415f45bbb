"""Reports for operations, finance and fleet management."""
