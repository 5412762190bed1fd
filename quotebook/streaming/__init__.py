"""Structured Streaming jobs that keep results current and survive restarts.

Every job takes a streaming DataFrame, a checkpoint folder and output
folders. Progress lives in the checkpoint; every write a micro-batch makes is
either a deterministic overwrite keyed by the batch id or an idempotent
merge, so a batch replayed after a stop neither loses nor repeats rows.
"""
