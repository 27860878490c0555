"""Structured Streaming queries: the message stream kept decoded, totalled and delivered."""
