"""Web pages as the sequence of tags and texts that browsers see in them, however broken they are.

Follows the tokenization of the WHATWG HTML standard: names in any case, missing quotes, repeated attributes, comments,
elements that hold text only, and character references with or without semicolon. It builds no tree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.entities import html5

_SPACE = r"\t\n\f "
_OPENING = re.compile(r"<(?:(?P<comment>!--)|(?P<bogus>[!?]|/(?=[^a-zA-Z]))|(?P<end>/?)(?P<name>[a-zA-Z][^" + _SPACE + r"/>]*))")
_COMMENT_END = re.compile(r"--!?>")
_ATTRIBUTE = re.compile(
    rf"""[{_SPACE}/]*+(?P<name>=?[^{_SPACE}/>=]*+)
         (?:[{_SPACE}]*+=[{_SPACE}]*+(?:"(?P<double>[^"]*+)(?:"|\Z)|'(?P<single>[^']*+)(?:'|\Z)|(?P<bare>[^{_SPACE}>]*+)))?""",
    re.VERBOSE)
_TAG_END = re.compile(rf"[{_SPACE}/]*+(>|\Z)")
_REFERENCE = re.compile(r"&(?:#[xX]([0-9a-fA-F]+);?|#([0-9]+);?|([0-9A-Za-z]+;?))")
#: Elements whose content is text, whatever it looks like.
TEXT_ONLY = {"script", "style", "title", "textarea", "xmp", "iframe", "noembed", "noframes", "plaintext"}
_SCRIPT_MARK = re.compile(rf"<!--|-->|<(/?)script(?=[{_SPACE}/>])", re.IGNORECASE)


def _numbered(code: int) -> str:
    if code == 0 or code > 0x10FFFF or 0xD800 <= code < 0xE000:
        return "�"
    if 0x80 <= code < 0xA0:  # pages mean these characters of the Windows code page
        return bytes([code]).decode("cp1252", "ignore") or chr(code)
    return chr(code)


def resolved(text: str, attribute: bool = False) -> str:
    """``text`` with its character references replaced. In attributes a name without semicolon doesn't count before a
    letter, a digit or ``=``, since addresses hold such."""
    def value(match: re.Match) -> str:
        hexadecimal, decimal, name = match.groups()
        if not name:
            return _numbered(int(hexadecimal, 16) if hexadecimal else int(decimal))
        if name.endswith(";") and name in html5:
            return html5[name]
        for size in range(len(name.rstrip(";")), 1, -1):
            if name[:size] in html5:
                after = name[size:size + 1] or text[match.end():match.end() + 1]
                return match[0] if attribute and (after == "=" or after.isalnum()) else html5[name[:size]] + name[size:]
        return match[0]

    return _REFERENCE.sub(value, text) if "&" in text else text


def _attributes(page: str, at: int) -> tuple[dict[str, str], int]:
    """The attributes from place ``at`` in a tag, and the place after the tag; -1 if the page ends within it."""
    found: dict[str, str] = {}
    while not (end := _TAG_END.match(page, at)):
        match = _ATTRIBUTE.match(page, at)
        name = match["name"].lower()
        value = match["double"] or match["single"] or match["bare"] or ""
        found.setdefault(name, resolved(value, attribute=True).replace("\0", "�"))
        at = match.end()
    return found, end.end() if end[1] else -1


def _text_end(page: str, at: int, name: str) -> int:
    """The place of the end tag that closes a text-only element whose content starts at ``at``."""
    if name == "plaintext":
        return len(page)
    if name != "script":
        match = re.compile(rf"</{name}(?=[{_SPACE}/>])", re.IGNORECASE).search(page, at)
        return match.start() if match else len(page)
    hidden = nested = False  # within <!-- -->, and within a script tag in there
    while match := _SCRIPT_MARK.search(page, at):
        at = match.end()
        if match[0] == "<!--":
            at -= 0 if hidden else 2  # its dashes can end it too
            hidden = True
        elif match[0] == "-->":
            hidden = nested = False
        elif not match[1]:
            nested = hidden
        elif nested:
            nested = False
        else:
            return match.start()
    return len(page)


def page_parts(page: str) -> Iterator[tuple[str, str, dict[str, str]]]:
    """The parts of a page in order, as (kind, name or text, attributes).

    Kinds are start and end (of an element, with its lower-case name), text (with references still in it) and plain (the
    content of text-only elements). A tag that the page ends in is left out.
    """
    page = page.replace("\r\n", "\n").replace("\r", "\n")
    at = text_from = 0
    while match := _OPENING.search(page, at):
        if match.start() > text_from:
            yield "text", page[text_from:match.start()], {}
        at = match.end()
        if match["comment"]:
            if short := re.compile("-?>").match(page, at):
                at = short.end()
            else:
                end = _COMMENT_END.search(page, at)
                at = end.end() if end else len(page)
        elif match["bogus"]:
            at = page.find(">", at) + 1 or len(page)
        else:
            name = match["name"].lower()
            attributes, at = _attributes(page, at)
            if at < 0:
                return
            yield "end" if match["end"] else "start", name, attributes
            if not match["end"] and name in TEXT_ONLY:
                end = _text_end(page, at, name)
                yield "plain", page[at:end], {}
                at = end
        text_from = at
    if text_from < len(page):
        yield "text", page[text_from:], {}
