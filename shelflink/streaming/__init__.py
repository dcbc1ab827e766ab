"""Structured Streaming jobs. Each returns a writer for the caller to configure with a trigger and start.

Files can arrive weeks late and none may be dropped, so no watermark could ever evict state. State grows with the data
and belongs on disk: use the RocksDB state store, as ``shelflink.session`` does. A micro-batch accesses state only for
its own keys and appends only its changes, so its cost does not depend on how much data was processed before.
"""
