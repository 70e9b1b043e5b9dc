"""Structured Streaming jobs.

Data can arrive months late, so no job uses a watermark or drops rows. Per-event state is kept in
date-partitioned tables rather than in the state store, and each micro-batch touches only the
affected date partitions.
"""
