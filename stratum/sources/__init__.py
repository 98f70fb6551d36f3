"""Readers for stored tables and raw files."""
