"""Streaming jobs that incrementally update stored tables as new files arrive.

Late data is never dropped, so there are no watermarks, and history is kept in stored tables rather
than in Spark's state store. Micro-batch writes are idempotent, so replaying a batch is safe.
"""
