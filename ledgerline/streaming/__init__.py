"""Structured Streaming jobs over arriving charges, change-feed events and
extract files. Every job keeps its progress and state in a checkpoint
folder, so it can be stopped and restarted at any point without losing or
repeating data.

A stateful stream fixes its number of state partitions when it first starts
(the session's ``spark.sql.shuffle.partitions`` at that moment) and keeps it
in its checkpoint; size that setting to the expected state before the first
start."""
