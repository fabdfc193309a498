"""Structured Streaming jobs that update tables as new files arrive.

Games are published days late and polls are also appended late, so no stream sets a watermark. Results
are independent of arrival order, micro-batch boundaries and restarts.
"""
