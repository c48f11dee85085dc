"""Structured Streaming jobs that incrementally update results as orders and reviews arrive.

Late data is never dropped, so there are no watermarks. Each job keeps its checkpoint, its sorted copies of the static
tables and its results in one folder. A micro-batch looks up only its own keys in those tables and writes table
versions derived from its batch ID, so replays are idempotent. Restarting after the static tables have changed
refreshes the copies and recomputes the counts that depend on them.
"""
