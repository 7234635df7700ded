"""Structured Streaming jobs over landing directories.

Captures can arrive days late and must not be dropped, so a watermark cannot bound the state store.
The jobs keep their state in partitioned tables instead, and each micro-batch reads only the
affected partitions. Batches are idempotent, giving effectively exactly-once results on restart.
"""
