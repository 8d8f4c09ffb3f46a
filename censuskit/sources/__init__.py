"""Readers for the survey tables and the files offices deliver."""
