"""Structured Streaming jobs for the incremental parts of the pipelines.

Landed tables arrive as files; each job reads them with ``readStream``,
keeps its progress in a checkpoint folder and writes through ``foreachBatch``
into committed snapshots, so a restart neither repeats nor loses work.
"""
