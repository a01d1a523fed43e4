"""Structured Streaming loads: prescribing lines processed as their files land."""
