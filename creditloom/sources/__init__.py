"""Readers and writers for input tables, CSV exports, feature files and job outputs."""
