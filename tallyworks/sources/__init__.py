"""Sources, sinks and table storage for jobs."""
