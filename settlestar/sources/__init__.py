"""Readers of the raw feed and of dimension tables left by earlier loads."""

from settlestar.sources.feed import read_feed, read_prior_dimension, table_path

__all__ = ["read_feed", "read_prior_dimension", "table_path"]
