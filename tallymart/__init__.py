"""A Spark warehouse for multi-currency payments: raw messages, typed staging tables and a daily mart."""

__version__ = "0.1.0"
