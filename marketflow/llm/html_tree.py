"""A small reader for HTML pages: text blocks and the container elements that they are in."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from zlib import crc32

_TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(/?)([A-Za-z][^\s/>]*+)([^>"']*+(?:"[^"]*+"[^>"']*+|'[^']*+'[^>"']*+)*+>|[^>]*+(?:>|\Z))|[!?/][^>]*+(?:>|\Z))""",
    re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""\s(?:hidden(?=[\s=>/])|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)

#: Elements whose content is no markup: it ends at their own end tag only.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "noembed", "noframes", "xmp", "template"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Containers: the nodes of a page's tree.
CONTAINERS = set("html head body main article section div aside header footer nav menu form fieldset dialog ul ol dl table tbody thead tfoot tr td th figure details address center".split())
#: Elements that begin and end a text block besides the containers.
BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre caption figcaption summary legend option hr hgroup".split())
#: Elements that a new element of the same group ends, if both are in the same container.
_CLOSED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ENDS_P = CONTAINERS | BLOCKS


@dataclass
class Node:
    """A container element, or a text block with names of its own. path is a hash of the tags and names from the page's root to it."""

    tag: str
    names: str
    path: int
    parent: int
    hidden: bool = False
    shape: list[str] = field(default_factory=list)  #: elements directly inside


def _text(parts: list[str]) -> str:
    text = "".join(parts)
    if "&" in text:
        text = text.replace("&amp;", "&") if text.count("&") == text.count("&amp;") else unescape(text)
    return " ".join(text.split())


def read_page(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Containers in page order, and text blocks with the index of the container each is in.

    Character references are decoded, white space inside a block is one space, and blocks
    without text are left out. Unclosed and stray tags are taken as browsers do in the common cases.
    """
    nodes = [Node("", "", 0, -1)]
    blocks: list[tuple[int, str]] = []
    parts: list[str] = []
    stack: list[tuple[str, int]] = [("", 0)]  # open elements, and the container each is in or is
    at, lower = 0, None

    def end_block() -> None:
        if parts:
            if text := _text(parts):
                blocks.append((stack[-1][1], text))
            parts.clear()

    while match := _TAG.search(html, at):
        if match.start() > at:
            parts.append(html[at : match.start()])
        at = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if tag == "br":
            parts.append(" ")
        elif match[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    if tag in _ENDS_P:
                        end_block()
                    del stack[depth:]
                    break
                if stack[depth][0] in CONTAINERS and tag not in CONTAINERS:
                    break  # a stray end tag does not close the container around it
        elif tag in RAW:
            lower = html.lower() if lower is None else lower
            end = lower.find(f"</{tag}", at) if len(lower) == len(html) else html.find(f"</{tag}", at)
            at = len(html) if end < 0 else end
        else:
            if tag in _ENDS_P:
                end_block()
                closed = _CLOSED_BY.get(tag, {"p"})
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] in closed or stack[depth][0] == "p":
                        del stack[depth:]
                        break
                    if stack[depth][0] in CONTAINERS:
                        break
            here = stack[-1][1]
            nodes[here].shape.append(tag)
            if tag in EMPTY:
                continue
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(match[3])).lower() if "=" in match[3] and tag in _ENDS_P else ""
            if tag in CONTAINERS or names:
                path = nodes[here].path * 0x100000001B3 + crc32(f"{tag} {names}".encode()) + 1 & (1 << 63) - 1
                nodes.append(Node(tag, names, path, here, bool(_HIDDEN.search(match[3]))))
                here = len(nodes) - 1
            stack.append((tag, here))
    if at < len(html):
        parts.append(html[at:])
    end_block()
    return nodes, blocks
