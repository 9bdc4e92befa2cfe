"""Streaming jobs that incrementally update stored tables.

Rows can arrive days late, with no upper bound, so a watermark could never expire state. State is
therefore kept in tables on shared storage instead of on the executors. Each micro-batch reads only
the affected days and writes only the changed rows, using its batch ID as the table version.
A batch replayed after a restart overwrites the same version, so writes are idempotent.
"""
