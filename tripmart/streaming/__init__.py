"""Structured Streaming jobs that incrementally update tables from the feeds.

Each job's checkpoint is stored alongside its table, and each micro-batch is written with a unique
load ID, so a job can resume after a stop or failure without losing or duplicating rows.
"""
