"""Readers for the stored tables and file formats."""
