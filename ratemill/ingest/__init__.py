"""Ingestion of raw input into loadable rates: parsing, constraint checks and the load calendar."""
