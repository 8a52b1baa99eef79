"""Readers of the call-centre tables and day-partitioned table sinks."""
