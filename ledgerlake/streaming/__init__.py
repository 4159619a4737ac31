"""Incremental jobs: continuous landing, continuous cleaning, live daily P&L and the
batch-by-batch policy merge.

The streaming jobs are Structured Streaming queries with a checkpoint folder: progress
(files or offsets seen, aggregation state, committed batches) is recorded durably, so a
query stopped at any moment resumes where it left off and no input is lost or counted
twice. Each ``run_*`` helper processes everything currently available and returns, which
suits scheduled runs; ``start_*`` helpers return the running query for continuous use.
"""

#: Files are taken however late they arrive; the list of files seen grows with their number.
MAX_FILE_AGE = "36500d"
