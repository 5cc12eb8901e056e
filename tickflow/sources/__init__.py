"""Readers and writers for tables and the message bus."""
