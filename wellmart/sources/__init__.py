"""Survey readers, table loading, sinks and catalog views."""
