"""Read-only checks of the source, the target and the run log."""
