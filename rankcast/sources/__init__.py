"""Readers and writers: landed tables, CSV ranking files, provider records and result sinks."""
