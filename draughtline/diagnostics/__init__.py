"""Voyage matching diagnostics: match quality, failure reasons and suggested improvements."""
