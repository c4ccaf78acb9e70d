"""Structured Streaming jobs. Each checkpoints its progress in the lake and resumes from that checkpoint."""
