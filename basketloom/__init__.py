"""Review analytics and market-basket mining on Apache Spark."""

__version__ = "0.1.0"
