"""Readers and writers for files, tables, the warehouse and the event topic."""
