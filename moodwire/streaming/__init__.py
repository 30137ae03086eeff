"""Structured Streaming jobs over the raw review topic and landing review files.

Every job needs a checkpoint folder; restarted on it, a job continues from its committed
offsets. File outputs are written per micro-batch under a run key (the checkpoint's query
id) and batch number, so a replayed batch replaces its own earlier output and a new
checkpoint never shadows an older one's.
"""
