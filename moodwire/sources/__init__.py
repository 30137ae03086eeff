"""Readers: labelled corpora, review CSVs and review topics (bounded and streaming)."""
