"""Readers for the topic dump, the stores and the message stream."""
