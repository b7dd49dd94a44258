"""Structured Streaming jobs over landed chat-event files."""
