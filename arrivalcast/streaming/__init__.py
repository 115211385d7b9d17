"""Structured Streaming jobs for incoming flight records.

Each job owns one directory containing its output table and checkpoint. When restarted on that directory,
it resumes from the checkpoint. No job uses a watermark, so late records are never dropped.
"""
