"""Readers and writers for the input tables, landing area, warehouse, export and JDBC."""
