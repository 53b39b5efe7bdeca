"""barflow: market price bars on Spark.

Pure DataFrame transforms (``operators``, ``functions``) with I/O at the edges
(``sources``), composed jobs (``plans``) and Structured Streaming pipelines
(``streaming``). Nothing connects on import; the caller owns the session.
"""

__all__ = ["schemas"]
