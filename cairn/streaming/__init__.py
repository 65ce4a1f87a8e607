"""Incremental jobs: file streams with keyed upserts, and idempotent batch merges."""
