"""Structured Streaming jobs: file ingest, running counts, first-seen tweets, change requests.

Every stream checkpoints its progress and state in a folder the caller
names; a restart with the same folder resumes where the last committed
micro-batch ended.  Sinks are written through ``foreachBatch`` with writes
that are safe to repeat for the same batch, so a batch replayed after a
crash changes nothing more.  No watermark is set anywhere: late rows are
kept and counted like any other.
"""

# File streams skip files much older than the newest one seen, after a week by
# default.  Dumps may arrive late, so the limit lies beyond any archive's life.
NO_FILE_TOO_OLD = "36500d"
