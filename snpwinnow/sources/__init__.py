"""Readers and writers for tables and bioinformatics text formats."""
