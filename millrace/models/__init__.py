"""Reproducible models fitted on event data: forecasting, scoring, segmentation and recommendations."""
