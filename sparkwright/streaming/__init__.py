"""Structured Streaming jobs: campaign notifications, traffic per customer and the order chain.

Transforms accept any DataFrame with the topic-record columns, streaming or static, so
the same code is tested on batches and run on streams. Sinks are written per
micro-batch id, so a replayed batch overwrites its own output instead of adding to it.
"""
