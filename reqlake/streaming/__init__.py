"""Continuous versions of the archive load, the marts and the staging checks.

Source rows arrive as a stream (files landing in a folder, or any other
streaming source with the ten raw columns). Running aggregates keep their
state in Spark's checkpointed state store and never drop a late row: every
row counts in the bucket of its own time, however late it arrives.
"""
