"""Structured Streaming jobs that update tables and reports as data arrives.

No job uses a watermark, because late data must never be dropped. Each job stores its progress in a ``checkpoint``
folder next to its output and writes by key, so replaying a micro-batch after a restart is idempotent.
With ``every=None`` a job processes the available data and stops; with a trigger interval it keeps running.
"""
