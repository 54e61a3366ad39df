"""Structured Streaming queries that update tables as legs and deposits arrive.

Rows can arrive weeks late and must still be counted, so no query sets a watermark. Each query stores its checkpoint
alongside its tables and every sink is idempotent, so a query can safely be stopped at any time.
"""
