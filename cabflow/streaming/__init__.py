"""Structured Streaming jobs over raw trip files arriving in a source folder.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch idempotently (by batch id), so a stop at any point followed by a
restart neither loses nor repeats rows.
"""
