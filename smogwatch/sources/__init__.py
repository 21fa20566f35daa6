"""Declared schemas, table readers and writers, and parsing of landed API payloads."""
