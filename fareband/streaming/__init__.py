"""Structured Streaming jobs.

Each job monitors the files of one input table. By default it processes all available files, at most
``files_per_batch`` per micro-batch, then stops and returns its saved output. Given a trigger ``interval``
such as ``"1 minute"``, it keeps running. When restarted with the same output directory, after a clean
shutdown or a crash, it resumes from its checkpoint.
"""
