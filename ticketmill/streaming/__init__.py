"""Structured Streaming jobs.

Each `start_...` function takes a stream and a `Schedule` and returns the running query. No job uses a watermark,
because corrections can arrive months late and must still be applied. Restarting from the same checkpoint after
any interruption neither loses nor duplicates rows.
"""
