"""Streaming jobs that ingest files incrementally instead of in a monthly batch.

Each call processes the files that arrived since the previous call, then returns. Sites send duplicates
and data that is months late, so no watermarks are used: each row is counted once, however late it arrives.
"""
