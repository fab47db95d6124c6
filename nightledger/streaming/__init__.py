"""Streaming jobs that update warehouse tables as files arrive.

Transactions can arrive days late and must not be dropped, so a watermark could never evict
entries from a state store. These jobs keep their state in date-partitioned tables instead: each
micro-batch reads only the affected partitions and commits its state and results atomically.
"""
