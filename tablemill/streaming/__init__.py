"""Structured Streaming jobs that update their results incrementally.

Each job is a class backed by an output directory. Its ``writer`` accepts any streaming DataFrame and leaves the
trigger to the caller; its other methods read the output written so far. Output is partitioned by batch ID, so a
micro-batch retried after a restart overwrites its previous attempt. No job drops late-arriving rows.
"""
