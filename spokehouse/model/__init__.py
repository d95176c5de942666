"""Operational and warehouse table definitions: columns, types, keys and constraints."""
