"""Structured Streaming jobs: continuous versions of the daily counts, the dump
loader and vehicle occupancy.  Each writes to a file sink with a checkpoint,
so a restart resumes where it stopped without losing or repeating output.
"""
