"""Structured Streaming jobs over arriving person batches and uploaded files.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
at the first unprocessed file.  Sinks are exactly-once: either Spark's file
sink, or ``foreachBatch`` writing each micro-batch once into a folder named
after its batch id, which a replay after a stop finds and skips.
"""
