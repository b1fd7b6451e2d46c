"""Structured Streaming versions of the jobs.

Every query keeps its progress in a checkpoint folder, so a stop and restart
resumes from the last committed batch.  Appended outputs use Spark's file
sink, whose commit log makes each batch appear exactly once; aggregate
results are republished whole after each batch as a new table version.
"""
