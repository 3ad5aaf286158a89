"""Structured Streaming jobs that update published tables as new files arrive.

These jobs use no watermarks, because orders can arrive months late and must still be counted.
"""
