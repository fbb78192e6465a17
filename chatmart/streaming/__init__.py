"""Streaming jobs that update tables incrementally as responses land.

Refetching a channel delivers messages that are years old, and none may be dropped as late data.
A watermark could never evict state, so the streams store their state in tables instead, and each
micro-batch reads only the month partitions it affects. Every batch is idempotent, so results do
not depend on arrival order, batch boundaries or restarts.
"""
