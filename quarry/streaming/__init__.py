"""Incremental jobs on Structured Streaming."""

from quarry.streaming.donation_feed import start_donation_feed

__all__ = ["start_donation_feed"]
