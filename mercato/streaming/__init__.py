"""Structured Streaming jobs: landed files in, checkpointed appends out.

Every job runs with ``trigger(availableNow=True)``: it drains what has landed and stops,
and a restart resumes after the last committed batch.
"""
