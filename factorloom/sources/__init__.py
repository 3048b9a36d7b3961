"""Readers for the input feeds and vendor files, and writers for tables and CSV exports."""
