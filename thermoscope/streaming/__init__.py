"""Structured Streaming jobs: live poll scoring, forecast decoding, windowed log counts and alerts."""
