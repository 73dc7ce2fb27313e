"""Money-laundering risk scoring for bank payments on Apache Spark."""

__version__ = "0.1.0"
