"""Structured Streaming jobs over the topic and the ingestion API.

Every job reads its source as a stream, writes to a sink with a checkpoint, and can be
stopped and restarted from that checkpoint without repeating or losing output. Run
with ``trigger(availableNow=True)`` a job processes everything available and stops,
then returns its sink read back as a batch DataFrame.
"""
