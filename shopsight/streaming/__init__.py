"""Structured Streaming jobs over the click stream and shopper requests.

Each job reads its table as a stream with a declared schema, removes
repeated deliveries with a watermark-bounded de-duplication, and writes
through an exactly-once sink with a checkpoint in the shared checkpoint
folder, so a stop at any point followed by a restart neither loses nor
repeats rows.
"""
