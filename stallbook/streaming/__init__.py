"""Structured Streaming jobs that incrementally update a store as mails and events arrive."""
