"""Structured Streaming jobs over file sources with checkpointed progress.

Staging, the marts and the execution log keep keyed state, so a micro-batch costs its own size (see their modules).
``foreachBatch`` hands the rows that a batch changed to a handler, which writes them to a folder of the batch or
merges them into the partitions they belong to.  A batch that Spark repeats after a failure hands over the same
rows, so it changes nothing.
"""
