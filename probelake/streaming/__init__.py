"""Structured Streaming jobs that keep persisted results up to date and recover after restarts."""
