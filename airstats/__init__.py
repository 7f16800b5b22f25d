"""Daily airport delay, cancellation and diversion statistics on Apache Spark."""

__version__ = "0.1.0"
