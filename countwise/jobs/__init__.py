"""Command-line jobs.

Run with ``python -m countwise.jobs.<job>`` locally, or on a cluster with
``spark-submit --py-files countwise.zip countwise/jobs/<job>.py``.
"""
