"""Readers for raw files and tables, and writers for reports and persisted tables."""
