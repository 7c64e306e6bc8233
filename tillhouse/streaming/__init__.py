"""Structured Streaming jobs.

Each job returns a configured writer: call ``start()`` to run it continuously, or pass it to
``runner.run_available_now`` to process the available data and stop. Jobs never drop late data, so
they cannot use watermarks. Per-key state lives in Spark's state store, where each trigger accesses
only the keys in its micro-batch. State grows with the stream, so keep it on disk, as the
recommended session settings do.
"""
