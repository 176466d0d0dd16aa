"""Load, store and analyse daily exchange rates from many publishers with Apache Spark."""

__version__ = "0.1.0"
