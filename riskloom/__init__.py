"""Credit scorecards and loan portfolio analytics on Apache Spark."""

__version__ = "0.1.0"
