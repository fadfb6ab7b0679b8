"""Structured Streaming jobs. All resume from their checkpoint without losing or duplicating input."""
