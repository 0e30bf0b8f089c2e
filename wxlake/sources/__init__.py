"""Readers and writers for tables, the topic, the lake, the API and sinks."""
