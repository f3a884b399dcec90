"""Readers and writers: message stream, archive, subscriber and serving tables."""
