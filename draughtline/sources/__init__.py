"""Readers for input tables and writers for intermediate and published tables."""
