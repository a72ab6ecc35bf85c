"""URL normalization (RFC 3986, section 6.2), so that equivalent URLs cannot bypass a rule."""

from __future__ import annotations

import re
import string

_UNRESERVED = frozenset(string.ascii_letters + string.digits + "-._~")
_PERCENT_ESCAPE_PATTERN = re.compile("%[0-9A-Fa-f]{2}")
_AUTHORITY_PATH_QUERY_PATTERN = re.compile("([^/?]*)([^?]*)(.*)", re.DOTALL)
_PORT_PATTERN = re.compile(r":[0-9]*\Z")


def canonical(address: str) -> str:
    """Return the canonical form of ``host/path?query``.

    Strips credentials, the port and the host's trailing dot, and lowercases the host. Decodes percent-encoded
    unreserved characters, uppercases the remaining escapes, and resolves empty, ``.`` and ``..`` path segments.
    """
    authority, path, query = _AUTHORITY_PATH_QUERY_PATTERN.match(
        _PERCENT_ESCAPE_PATTERN.sub(_normalize_percent_escape, address)
    ).groups()
    host = _PORT_PATTERN.sub("", authority.rpartition("@")[2]).rstrip(".").lower()
    segments: list[str] = []
    for segment in path.split("/"):
        if segment == "..":
            del segments[-1:]
        elif segment not in ("", "."):
            segments.append(segment)
    if path.endswith(("/", "/.", "/..")):
        segments.append("")
    return f"{host}/{'/'.join(segments)}{query}" if address else ""


def _normalize_percent_escape(escape: re.Match) -> str:
    character = chr(int(escape[0][1:], 16))
    return character if character in _UNRESERVED else escape[0].upper()
