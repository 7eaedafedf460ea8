"""Structured Streaming jobs over the reader log (checkpointed, restartable)."""
