"""Millrace turns event streams and messy files into analytics-ready tables on Apache Spark."""

from millrace.run import Run
from millrace.session import build_session

__all__ = ["Run", "build_session"]
