"""Readers, record parsing and writers."""
