"""Maintenance jobs that repair, purge, cluster and export store tables."""
