"""Structured Streaming jobs that process all available data and then stop.

Rows can arrive weeks late and none may be dropped, so a watermark could never evict state. State is
therefore stored in date-partitioned tables instead of the executors' state store, and each
micro-batch writes only the partitions that it changes.
"""
