"""Structured Streaming versions of the feeds.

Sources are folders where files land; progress is recorded in a checkpoint folder so
a restarted query neither loses nor repeats input.  Sinks are either Spark's file
sink (exactly-once through its commit log) or ``foreachBatch`` writes that replace a
folder named by the batch id, so a replayed batch overwrites its own output.
"""
