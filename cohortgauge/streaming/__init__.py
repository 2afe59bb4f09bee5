"""Incrementally update results from new files with Structured Streaming.

Registrations and hospital records can arrive years late and must still be counted, so no stream
uses a watermark. State is stored in RocksDB, on disk and in the checkpoint, not on the JVM heap.
"""
