"""Structured Streaming jobs that incrementally update stored tables as fact files arrive.

Facts can arrive years after their business date and must not be dropped, so these streams have no
watermark. Each micro-batch is upserted under its batch ID, which makes replays after a restart
idempotent. All state lives in the stored tables, so a stream is not tied to the size of its cluster.
"""
