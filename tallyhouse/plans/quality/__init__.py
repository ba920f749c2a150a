"""Jobs that load, profile and reconcile the input tables."""
