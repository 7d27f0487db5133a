"""Tests for the text corpus operators."""
