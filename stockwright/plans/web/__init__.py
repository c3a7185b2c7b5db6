"""Jobs that process the raw web request log."""
