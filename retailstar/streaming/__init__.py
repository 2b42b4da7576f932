"""Structured Streaming over later extracts: exactly-once ingestion with metrics,
alerts and keyed tables (delta), and the streaming star load (star_stream).
"""
