"""Streaming jobs that update tables incrementally as files arrive.

Rows may arrive months late, so no stream has a watermark. Batch writes are idempotent, which gives
exactly-once results when restarting from a checkpoint.
"""
