"""Structured Streaming jobs: a live monthly leaderboard and continuous
detection on landing camera frames."""
