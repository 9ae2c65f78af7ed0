"""Streaming queries that keep result tables up to date as tester output arrives.

Runs replay different years, so event time does not indicate lateness: there are no watermarks and
no late rows are dropped. Each ``maintain_*`` function starts a query that writes to a
``ResultStore`` at ``output`` and checkpoints to ``output/checkpoint``. Every write is idempotent,
so a batch can safely be retried after a failure.
"""
