"""Structured Streaming forms of the batch mart, de-duplication, rule summary and alerts."""
