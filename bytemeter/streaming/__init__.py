"""Structured Streaming queries of the live metering job."""
