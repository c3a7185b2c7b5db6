"""Spark jobs: functions that take (spark, data_dir), read the store and return a DataFrame."""
