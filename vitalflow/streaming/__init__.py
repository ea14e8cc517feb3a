"""Structured Streaming scoring job: messages -> bronze -> silver -> gold -> serving."""
