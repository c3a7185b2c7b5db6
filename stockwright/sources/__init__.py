"""Data sources and sinks: explicit schemas, the published store and scratch storage."""
