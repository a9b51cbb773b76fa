"""Structured Streaming jobs: continuous decoding, detection, storage and alerts.

Sources are streaming DataFrames (files here; Kafka in production reads the
same columns). Every job is checkpointed below the shared checkpoint folder,
so it resumes after a restart without reading a record twice.
"""
