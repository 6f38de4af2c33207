"""Structured Streaming jobs: the billing steps run micro-batch by micro-batch.

Each job is a ``writeStream.foreachBatch`` whose batch function reuses the
batch operators.  State that must survive restarts and reach across
micro-batches lives in epoch tables below a shared folder
(:class:`billprep.streaming.ledger.EpochLedger`): every micro-batch writes
its outputs under its own epoch id and commits them with a marker written
last, so a replayed micro-batch is recognised and skipped, and readers only
see committed epochs.
"""
