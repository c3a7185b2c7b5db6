"""Jobs that load staged or synthetic data into the store."""
