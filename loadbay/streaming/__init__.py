"""Structured Streaming jobs.

Each job is a function that returns a stream writer, which `loadbay.streaming.runner` starts. Restarting
from the same checkpoint neither loses nor duplicates rows. By default late data is never dropped,
so state is unbounded and is stored in RocksDB.
"""
