"""Readers for the workbook export tables and the canonical cell table."""
