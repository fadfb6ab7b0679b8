"""Batch jobs: each reads its sources, applies operators, writes its outputs and returns its counts."""
