"""Readers, catalog helpers and writers for flow and experiment tables."""
