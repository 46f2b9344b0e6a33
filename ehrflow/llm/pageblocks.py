"""HTML pages as sequences of text blocks with the elements around them."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

#: Elements that format text inside a block and don't end it.
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr
math mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content no page shows as its text; they don't end a block.
RAW = frozenset("script style noscript template textarea iframe svg annotation annotation-xml object canvas".split())
#: Those of them that end in their own tag if it closes itself.
FOREIGN = frozenset(["svg", "annotation", "annotation-xml"])

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*+)?)*+)>""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*))""", re.I)
WORD_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class PageBlock:
    """A text between block-level tags, the names on the path to it, and the share of it inside links."""

    text: str
    path: tuple[tuple[str, ...], ...]
    linked: float


def names_of(tag: str, attributes: str) -> tuple[str, ...]:
    """An element's tag, and the words of its class, id, role and property names."""
    words = [w.lower() for m in NAMED.finditer(attributes) for w in WORD_PARTS.findall(m[1] or m[2] or m[3] or "")] if "=" in attributes else []
    return (f"<{tag}>", *words)


def page_blocks(page: str) -> list[PageBlock]:
    """All text blocks of a page in order, character references decoded and white space joined."""
    blocks: list[PageBlock] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    in_link, linked = 0, 0

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append(PageBlock(text, tuple(names for _, names in stack), min(1.0, linked / len(text))))
            parts.clear()
        linked = 0

    at, size = 0, len(page)
    while at < size:
        tag = MARKUP.search(page, at)
        text = page[at : tag.start() if tag else size]
        if text:
            parts.append(text)
            linked += len(text) if in_link else 0
        if not tag:
            break
        at = tag.end()
        if tag[2] is None:
            if tag[0].startswith("<![CDATA["):
                parts.append(tag[0][9:-3])
            continue
        name = tag[2].lower()
        if name in INLINE:
            in_link = max(0, in_link + (-1 if tag[1] else 1)) if name == "a" else in_link
        elif name == "br":
            parts.append(" ")
        elif name in RAW:
            if tag[1] or name in FOREIGN and tag[3].endswith("/"):
                continue
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else size if name in ("script", "style", "textarea") else at
        else:
            close()
            in_link = 0
            if tag[1]:
                depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
                if depth is not None:
                    del stack[depth:]
            elif name not in VOID and not tag[3].endswith("/"):
                if stack and stack[-1][0] == "p" or stack and stack[-1][0] == name and name in ("li", "dt", "dd", "tr", "td", "th", "option"):
                    stack.pop()
                stack.append((name, names_of(name, tag[3])))
    close()
    return blocks
