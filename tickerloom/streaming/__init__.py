"""Streaming jobs that incrementally update tables as files arrive.

No job uses a watermark: late-arriving rows are processed and correct earlier output. The final
table is independent of file order, micro-batch boundaries and restarts.
"""
