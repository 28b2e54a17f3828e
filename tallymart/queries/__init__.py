"""Predefined queries that run every job and report against a snapshot dataset.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Reports are read-only. Jobs
write to a new warehouse in the shared directory and return the rows they stored, so they can be used
to test a deployment on a copy of its data.
"""
