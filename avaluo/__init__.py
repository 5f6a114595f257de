"""Profile, clean and price property listings with Spark."""

__version__ = "0.1.0"
