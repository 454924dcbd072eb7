"""Structured Streaming jobs.

* ``ingest``  -- typed ingestion with quarantine through the exactly-once file sink.
* ``reports`` -- the access-log reports as all-time running totals.
* ``trends``  -- hashtag counts and rankings over sliding windows, exact and bounded.
* ``archive`` -- kept posts archived as JSON lines, one folder per micro-batch.
* ``batches`` -- per-batch folders that make ``foreachBatch`` sinks replay-safe.
"""
