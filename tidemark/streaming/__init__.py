"""Structured Streaming jobs whose state lives in tables: the history kept up to
date as release rows land, and the upload feeds (rollups, daily activity and
the queue sync)."""
