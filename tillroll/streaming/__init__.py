"""Structured Streaming jobs over the live feed and incoming export files.

Each job keeps its checkpoint and tables in one folder, and resumes from that checkpoint when restarted
on the same folder. Results are independent of arrival order and micro-batch boundaries.

* ``feed`` contains the jobs that depend only on the stream. They keep their state in Spark's state
  store, so the cost of a micro-batch is proportional to its input size.
* ``customers`` and ``centres`` contain the jobs that extend the sales history. The history is too large
  for a state store, so they build on the persisted tables in ``tillroll.incremental``.
"""
