"""Structured Streaming jobs that keep stored tables up to date.

None of the jobs uses a watermark: rows that arrive weeks late are still processed, and the final tables do
not depend on arrival order. Each job returns its ``StreamingQuery``. By default, the query processes all
available data and stops; with ``every="1 minute"`` it keeps running at that trigger interval. When restarted
with the same output folder, it resumes from its checkpoint.
"""
