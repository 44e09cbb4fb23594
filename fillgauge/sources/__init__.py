"""Readers and parsers that convert raw input into typed, deduplicated rows."""
