"""Readers and writers for input tables, stored tables, text, whole files and databases."""
