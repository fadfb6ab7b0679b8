"""Read-only reports on pipeline health and on the events in the lake."""
