"""Structured Streaming jobs over arriving clickstream and purchase-feed files.

Every micro-batch is written with ``foreachBatch`` into partitions keyed by
the batch id and replaced with dynamic overwrite. A batch replayed after a
restart reads the same offsets, recomputes the same rows and rewrites the
same partitions, so outputs are exactly-once without a transactional table
format. Duplicates across batches are removed by an anti-join against the
rows of earlier batches only, which keeps replays deterministic.
"""
