"""Readers and writers for the message topic, CSV files, SQL databases and warehouse tables."""
