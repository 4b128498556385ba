"""Sales analytics on Spark, from raw customer and purchase files to dashboard metrics."""

from tallylake.session import build_session
from tallylake.sources.lake import Lake

__all__ = ["Lake", "build_session"]
