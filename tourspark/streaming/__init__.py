"""Structured Streaming versions of revenue, seats, summary, audit feed, lifecycle, admission and sign-ups."""
