"""Plan, score and audit weekly product offers for a large customer base with Spark."""

__version__ = "0.1.0"
