"""Structured Streaming jobs: resumable page ingest and first-seen posting counts.

Both keep their state in tables written per micro-batch (``batch_id=N``
folders) rather than in the streaming state store: a batch reads only the
output of earlier batches, overwrites its own folder, and the checkpoint
commits it afterwards. A replayed batch therefore rewrites the same rows,
and a restart resumes after the last committed batch.
"""
