"""Structured Streaming jobs. No job sets a watermark, so late events are never dropped."""
