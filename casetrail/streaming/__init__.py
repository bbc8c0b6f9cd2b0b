"""Structured Streaming versions of the jobs.

Every stream keeps its progress in a checkpoint folder and commits each
micro-batch as a new snapshot whose manifest line is keyed by the batch id,
so a replayed batch (after a crash between the sink and the commit log) finds
its snapshot and does nothing, and a restart continues from the last
committed batch.
"""
