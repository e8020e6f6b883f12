"""Readers and writers for the warehouse, batch files, stored tables and databases."""
