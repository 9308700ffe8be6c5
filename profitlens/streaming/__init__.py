"""Structured Streaming versions of the report, the line sink and a daily watermarked aggregate."""
