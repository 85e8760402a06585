"""Structured Streaming jobs that incrementally update stored tables.

Corrections can arrive days or weeks late and must still be applied, so no job uses a watermark. Unbounded
state is therefore kept in partitioned tables instead of the state store, and each micro-batch rewrites only
the periods it affects. Every job can restart from its checkpoint and is idempotent: replaying a batch
has no effect.
"""
