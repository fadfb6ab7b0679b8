"""Data sources and sinks: zones, the lake, keyed tables, documents and message streams."""
