"""Readers for receiver logs and stored tables, and writers for results."""
