"""Structured Streaming jobs that update tables incrementally as files arrive.

Files arrive late and out of order, so no job relies on a watermark or on micro-batch order. Each
table records its last committed batch ID, so replaying a batch after a restart is idempotent.
"""
