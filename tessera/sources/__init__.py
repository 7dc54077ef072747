"""Readers for typed tables and raw delimited lines, and result-folder writers."""
