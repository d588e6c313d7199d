"""Time-series joins, windows and aggregations that stay parallel under key skew."""
