"""Search-rank tracking on Spark: collect positions, keep their history, compare and report."""

__version__ = "0.1.0"
