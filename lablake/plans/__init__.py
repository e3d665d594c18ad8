"""Composed jobs: each function reads the lake's tables and returns or publishes a result.

Job functions take a session and the folder holding the raw tables
(``<folder>/<table>.parquet``); jobs that publish layers write them into a new
folder under the session's shared checkpoint directory, or under a lake root
the caller names.
"""
