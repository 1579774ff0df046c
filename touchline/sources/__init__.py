"""Typed readers for the input tables and writers for stored results."""
