"""Structured Streaming jobs over the synced bill and app-order files.

Each job reads its tables with ``readStream`` and adds the rows of every batch
to tables in parts from ``foreachBatch``. Which versions count is decided over
all rows when a table is read, so replaying a batch after a restart (the
checkpoint has not yet recorded it) gives the same tables: nothing is lost and
nothing is counted twice, and the final state does not depend on how the
input was cut into batches.
"""
