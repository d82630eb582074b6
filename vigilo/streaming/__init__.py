"""Structured Streaming jobs: detection streams, the detection job, the live monitor and state-store settings."""
