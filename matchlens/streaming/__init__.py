"""Structured Streaming jobs: live champion win rates, the continuous match update and live lineups."""
