"""Readers and writers for raw tables, CSV feeds, exports and the published warehouse."""
