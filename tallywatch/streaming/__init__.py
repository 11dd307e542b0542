"""Structured Streaming jobs that consume the message topics.

Each job stores its checkpoints alongside its tables in `output_dir`. Rerunning with the same
folder resumes from those checkpoints without data loss or duplicates.
"""
