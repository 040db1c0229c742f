"""Streaming jobs that incrementally update result tables as reviews arrive.

The jobs accept arbitrarily late rows and out-of-order batches, so they use no watermarks. Each job
stores its checkpoint and tables in one output folder; restarting it on that folder resumes
processing with exactly-once semantics.
"""
