"""Readers and writers. All path and file format handling is confined to this package."""
