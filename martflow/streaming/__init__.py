"""Structured Streaming jobs over arriving raw tables.

Each micro-batch is handled in ``foreachBatch`` and written under its batch
id, replacing whatever an earlier attempt of the same batch wrote. With the
checkpoint recording which batches committed, a stop and restart at any
point ends with the same tables: a replayed batch overwrites its own output
and is never counted twice. Late rows are kept, however late.
"""
