"""Incremental jobs: Structured Streaming queries and the curated bar store.

Outputs are merge-on-read tables: every micro-batch appends the rows it
changed, tagged with its batch id (or carrying their own version order), and
readers keep the latest version per key. Appends are idempotent under replay
(a replayed batch rewrites identical rows) and nothing is ever deleted, so a
query restarted from its checkpoint neither loses nor double-counts work.
"""
