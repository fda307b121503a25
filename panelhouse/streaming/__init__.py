"""Structured Streaming jobs that consume the observation feed and the audit log.

Each job processes all available data in micro-batches and returns its output table. When rerun
with the same `warehouse_dir`, it resumes from its checkpoint and reads only new files.

Revisions and duplicates can arrive arbitrarily late, so there are no watermarks: state holds one
small entry per cell or record. Each batch writes only the rows it changed, and writes are
idempotent, so batch boundaries, arrival order and restarts don't affect the result.
"""
