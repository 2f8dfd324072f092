"""Structured Streaming jobs that incrementally update stored results.

Each ``start_*_stream`` function starts a query and returns it. By default the query processes all
available data and stops; with an ``interval`` it keeps running. Calling it again with the same
output resumes from the checkpoint. Late data is never dropped, so there are no watermarks.
"""
