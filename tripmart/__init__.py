"""PySpark jobs for building and analyzing a taxi trip data warehouse."""

__version__ = "0.2.0"
