"""Structured Streaming jobs: the live leaderboard and the snapshot accumulator."""
