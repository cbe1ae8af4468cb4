"""Coupon-redemption analytics on Spark: typed sources, reports, quality checks,
incremental loads, redemption models and streaming jobs over coupon logs."""

__version__ = "0.1.0"
