"""Restartable Structured Streaming jobs that process transaction deliveries."""
