"""Web archives: WARC records in ZIP packages with a CDXJ index (the WACZ layout), read by byte ranges."""

from sitemerge.llm.archives.reader import read_index, read_records, resolve_revisits
from sitemerge.llm.archives.writer import list_packages, write_packages

__all__ = [
    "list_packages",
    "read_index",
    "read_records",
    "resolve_revisits",
    "write_packages",
]
