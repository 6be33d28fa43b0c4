"""Spark jobs that validate a card-settlement feed, load it into a star schema and
report interchange volume, revenue, rate and rank."""

from settlestar.schema import BUSINESS_COLUMNS, FEED_SCHEMA, Star

__all__ = ["BUSINESS_COLUMNS", "FEED_SCHEMA", "Star"]
