"""Main text of web pages by two passes of block rules.

Markup is cut into blocks at block-level tags. The first pass decides what it
can: blocks of menus, headers, footers, sidebars, forms, adverts, notices and
comments are boilerplate, as are blocks dense in links outside the page's article;
blocks inside it, and long blocks with many stop words, are content. Names such as
``share`` or ``ad-hoc`` may also mark parts of an article; there, stop words, length
and links decide. The second
pass gives ambiguous, mostly short, blocks the label of their nearest decided
neighbours.

Null and empty html, and pages without content, give an empty text. Unclosed
tags, stray closing tags and very long pages are read as they come. Repeated
rows are extracted one by one.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SHORT_CHARS = 70
LONG_CHARS = 200
MAX_LINK_DENSITY = 0.33
STOPWORDS_HIGH = 0.30
STOPWORDS_LOW = 0.10

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be been but by for from had has have he her his i in is it its not of on or
she that the their them they this to was we were which who will with you
aber als am auch auf aus bei bin bis das dem den der des die durch ein eine einem einen einer er
es für hat ich ihr im ist mit nach nicht noch nur oder sich sie sind so über um und von vor war
wie wir zu zum zur
au aux avec ce ces cette dans de du elle en est et il ils je la le les leur mais ne nous on ou
par pas pour que qui sa se ses son sont sur un une vous
al como con del donde el ella ellos era esta este fue ha las lo los más muy no o para pero por
porque se sin sobre su sus también una y ya
""".split())

# Elements whose content is never text of the page.
_SKIPPED = "script|style|noscript|template|svg|iframe|object|select|textarea|button|head|math"
_PIECE = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SKIPPED})\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|[^<]+|<",
    re.S | re.I)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_NAME_WORD = re.compile(r"[a-z]+")

BOILERPLATE_TAGS = frozenset(["nav", "header", "footer", "aside", "form", "menu", "dialog"])
CONTENT_TAGS = frozenset(["article", "main"])
# Words in class, id or role that mark boilerplate containers.
BOILERPLATE_NAMES = frozenset("""
ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs consent cookie cookies
copyright disclaimer footer gdpr login masthead menu modal nav navbar navigation newsletter notice
pager pagination popup promo promoted promotion recommended related share sharing sidebar signup
social sponsor sponsored subscribe teaser toolbar widget
""".split())
# Of these, the ones that also name parts of articles.
LOOSE_NAMES = frozenset("""
alert banner disclaimer notice promotion recommended related share sharing social teaser
""".split())
COMMENT_NAMES = frozenset("comment comments commentlist disqus discussion replies reply".split())
_INLINE = frozenset("""
a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp
small span strike strong sub sup time tt u var wbr
""".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr p li".split())


class Block:
    """Text between two block-level tags, with what the rules need to know about it."""

    __slots__ = ("parts", "linked", "place", "label")

    def __init__(self, place: str):
        self.parts: list[str] = []
        self.linked = 0
        self.place = place
        self.label = ""


def _place(tag: str, attributes: str, outer: str) -> str:
    """Where the content of an element stands.

    One of comments, boilerplate, article, page, or marked: inside the article, but
    under a name that may stand for boilerplate.
    """
    if outer == "comments" or tag in ("html", "body"):
        return outer
    words, names = set(), set()
    if attributes:
        for value in _NAMED.findall(attributes):
            names.update(value.lower().strip("\"'").split())
            words.update(_NAME_WORD.findall(value.lower()))
    if words & COMMENT_NAMES:
        return "comments"
    if tag in CONTENT_TAGS:
        return "article"
    if tag in BOILERPLATE_TAGS and not (tag == "header" and outer == "article"):
        return "boilerplate"
    if not words & BOILERPLATE_NAMES:
        return outer
    if outer in ("article", "marked") and not names & (BOILERPLATE_NAMES - LOOSE_NAMES):
        return "marked"
    return "boilerplate"


def page_blocks(page: str) -> list[tuple[str, float, str]]:
    """Text, link density and place of each non-empty block, in page order."""
    stack: list[tuple[str, str]] = [("", "page")]
    links = 0
    blocks = [Block("page")]
    for piece in _PIECE.finditer(page):
        tag = piece[3]
        if tag is None:
            text = piece[0]
            if text[0] != "<" or text == "<":
                blocks[-1].parts.append(text)
                if links:
                    blocks[-1].linked += len(text.strip())
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if piece[2] else 1
        if tag in _INLINE and not (tag not in _VOID and piece[4] and _NAMED.search(piece[4])
                                   and _place(tag, piece[4], "page") != "page"):
            continue
        if tag == "br":
            blocks[-1].parts.append(" ")
            continue
        links = 0
        if piece[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
            place = stack[-1][1]
        else:
            place = _place(tag, piece[4], stack[-1][1])
            if tag not in _VOID and not piece[4].endswith("/"):
                stack.append((tag, place))
        blocks.append(Block(place))
    found = []
    for block in blocks:
        text = " ".join(entities.unescape("".join(block.parts)).split())
        if text:
            found.append((text, min(1.0, block.linked / len(text)), block.place))
    return found


def first_pass(text: str, link_density: float, place: str, has_article: bool) -> str:
    """``content``, ``boilerplate`` or, when undecided, ``unclear``."""
    if place in ("comments", "boilerplate"):
        return "boilerplate"
    if place == "article":
        linked = link_density > MAX_LINK_DENSITY
        return "unclear" if linked and len(text) < SHORT_CHARS else "content"
    if link_density > MAX_LINK_DENSITY or (has_article and place == "page"):
        return "boilerplate"
    words = text.lower().split()
    density = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)
    if place == "marked":
        long = len(text) >= SHORT_CHARS
        return "content" if long and density >= STOPWORDS_LOW else "boilerplate"
    if len(text) >= SHORT_CHARS and density >= STOPWORDS_HIGH:
        return "content"
    if len(text) >= LONG_CHARS:
        return "content" if density >= STOPWORDS_LOW else "unclear"
    return "unclear"


def second_pass(labels: list[str]) -> list[str]:
    """Unclear blocks take the label of the nearest decided block; content wins a tie."""
    n = len(labels)
    near: list[list[tuple[int, str]]] = [[] for _ in labels]
    for order in (range(n), range(n - 1, -1, -1)):
        last = None
        for i in order:
            if labels[i] != "unclear":
                last = i
            elif last is not None:
                near[i].append((abs(i - last), labels[last]))
    return [label if label != "unclear" else
            min(near[i], key=lambda x: (x[0], x[1] != "content"))[1] if near[i] else "content"
            for i, label in enumerate(labels)]


def extract_text(page: str | None) -> str:
    """The main text of one page: content blocks joined by one space."""
    blocks = page_blocks(page or "")
    has_article = any(place == "article" for _, _, place in blocks)
    labels = second_pass([first_pass(*b, has_article) for b in blocks])
    return " ".join(text for (text, _, _), label in zip(blocks, labels) if label == "content")


@F.pandas_udf(StringType())
def main_text(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Column function from html to the main text."""
    for batch in pages:
        yield batch.map(extract_text, na_action=None)
