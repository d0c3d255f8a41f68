"""Column expressions used across the reports; all are native Spark functions."""

from tillpoint.functions.names import canonical_category, normalise_key, first_chars
from tillpoint.functions.ratios import pct_of, share_pct

__all__ = ["canonical_category", "normalise_key", "first_chars", "pct_of", "share_pct"]
