"""Structured Streaming jobs: the chat-button click log, selection counts, and tables
kept current as record versions and landing files arrive."""
