"""Readers and writers for the tables, exports and map layers."""
