"""Web addresses: references resolved against a base as RFC 3986 says, without changing case or encoding."""

from __future__ import annotations

import re

_ADDRESS = re.compile(r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?", re.DOTALL)


def _without_dots(path: str) -> str:
    """``path`` with its ``.`` and ``..`` segments worked off."""
    kept: list[str] = []
    segments = path.split("/")
    for i, segment in enumerate(segments):
        last = i == len(segments) - 1
        if segment == "..":
            if len(kept) > 1 or kept and kept[0]:
                kept.pop()
        elif segment != ".":
            kept.append(segment)
            continue
        if last:
            kept.append("")
    joined = "/".join(kept)
    return "/" + joined.lstrip("/") if path.startswith("/") and not joined.startswith("/") else joined


def absolute_address(reference: str, base: str | None) -> str | None:
    """The address that ``reference`` means on a page at ``base``; None if that isn't absolute."""
    scheme, host, path, query, fragment = _ADDRESS.fullmatch(reference).groups()
    if scheme is None:
        own_scheme, own_host, own_path, own_query, _ = _ADDRESS.fullmatch(base or "").groups()
        if own_scheme is None:
            return None
        scheme = own_scheme
        if host is None:
            host = own_host
            if not path:
                path, query = own_path, own_query if query is None else query
            elif path.startswith("/"):
                path = _without_dots(path)
            elif own_host is not None and not own_path:
                path = _without_dots("/" + path)
            else:
                path = _without_dots(own_path[:own_path.rfind("/") + 1] + path)
        else:
            path = _without_dots(path)
    else:
        path = _without_dots(path)
    return "".join((scheme, ":", "" if host is None else "//" + host, path, "" if query is None else "?" + query,
                    "" if fragment is None else "#" + fragment))
