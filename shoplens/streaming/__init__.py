"""Streaming jobs that update tables incrementally while crawl data is still arriving.

Each job takes streaming DataFrames, such as those from `sources.tables.stream_table`, processes all available
data, and returns its output table. Progress is checkpointed in the output folder, so rerunning a job processes
only new files, even after a crash. Late-arriving rows are never dropped.
"""
