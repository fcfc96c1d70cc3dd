"""Main text of web pages by tag-path ratios.

Blocks of text that stand at the same root-to-leaf tag path usually play the same part in
a page.  Article paragraphs have long texts with much punctuation; menus and notices don't
(Wu et al., "Web news extraction via path ratios", 2013).
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from html import unescape

from pyspark.sql import DataFrame

from pitwall.llm.shared import annotate

TAG = re.compile(r"""<(?:!--(?:.*?--!?>|>|.*\Z)|[!?][^>]*+(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+'|["'])*?)(>|\Z))""", re.S)
MARKING = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
PUNCTUATION = re.compile(r"[.,;:!?…、。！，：；？]")

# Elements without an end tag, elements whose content is no markup, and those that don't start a new block.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title xmp iframe noembed noframes".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())

# Elements that never hold article text, and words in class, id or role that tell the same.
NEVER = set("head script style noscript template textarea title iframe noembed noframes object svg canvas select button datalist nav "
            "footer aside menu dialog audio video".split())
ASIDE_WORDS = set("ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo promotion comment comments "
                  "disqus reply replies respond cookie cookies consent notice notices alert popup modal newsletter subscribe "
                  "signup login search share sharing social related recommended breadcrumb breadcrumbs pagination pager".split())
FRAME_WORDS = set("nav navbar navigation menu header masthead banner footer sidebar widget widgets toolbar complementary contentinfo".split())
ARTICLE_WORDS = set("article content main post entry story text body page wrapper container".split())


def main_text(html: str | None) -> str:
    """The article's text, one line per block; empty if there is none.

    Short blocks, such as list items, belong to it if they share its wrapping element or,
    on a page without one, stand between its first and last long block.
    """
    blocks = _blocks(html or "")
    if not blocks:
        return ""
    chosen = _content_paths(blocks)
    at = [i for i, (path, _, _) in enumerate(blocks) if path in chosen]
    first, last = blocks[at[0]][1], blocks[at[-1]][1]
    root = first
    while root.parent and not root.opened <= last.opened <= root.closed:
        root = root.parent
    if root.whole_page:
        return "\n".join(text for _, _, text in blocks[at[0]:at[-1] + 1])
    return "\n".join(text for path, element, text in blocks if path in chosen or root.opened <= element.opened <= root.closed)


def extract_main_text(pages: DataFrame, html: str = "html", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) to every row.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments and scripts are
    left out.  Character references are decoded, white space inside a block becomes one
    blank, and blocks are joined in page order by one line feed.  Missing or empty pages
    give an empty text; a page without tags is one block.  ``keep`` names the columns to
    return beside the two, all by default; columns that have one of the two names are
    replaced.
    """

    def read(sources: Sequence[str | None]) -> dict[str, Sequence]:
        texts = [main_text(source) for source in sources]
        return {"text": texts, "n_chars": [len(t) for t in texts]}

    return annotate(pages, html, read, {"text": "string", "n_chars": "long"}, keep)


class Element:
    """An open or closed element that isn't inline, with a link to the one around it.

    ``path`` numbers the names from the root to it.  Elements count up as they open, so
    those inside one have the numbers from ``opened`` to ``closed``.  What an element
    takes over from those around it is settled when it opens, so that no step has to
    walk up a deep page.
    """

    __slots__ = ("parent", "path", "opened", "closed", "form", "whole_page")

    def __init__(self, parent: Element | None, name: str, path: int, opened: int):
        self.parent, self.path, self.opened, self.closed = parent, path, opened, opened
        self.form = self if name == "form" else parent.form if parent else None
        self.whole_page = name in ("", "html", "body") and (parent is None or parent.whole_page)


def _content_paths(blocks: list[tuple]) -> set[int]:
    """Paths whose smoothed and fused ratios reach a part of the page's best."""
    totals: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    siblings: dict[int, set[int]] = defaultdict(set)
    for path, element, text in blocks:
        total = totals[path]
        total[0] += 1
        total[1] += len(text)
        total[2] += len(PUNCTUATION.findall(text))
        siblings[element.parent.path if element.parent else 0].add(path)

    def fused(path: int) -> float:
        blocks_there, chars, marks = totals[path]
        return chars / blocks_there * (1 + marks / blocks_there)

    scores = {path: fused(path) for path in totals}
    near = [(group, sum(scores[p] for p in sorted(group)) / len(group)) for group in siblings.values()]
    smooth = {path: (scores[path] + mean) / 2 for group, mean in near for path in group}
    least = max(smooth.values()) / 4
    return {path for path, score in smooth.items() if score >= least}


def _blocks(html: str) -> list[tuple[int, Element, str]]:
    """Blocks of text outside boilerplate: number of the tag path, innermost element, and text."""
    page = Element(None, "", 0, 0)
    # Open tags: name, whether boilerplate, inside boilerplate or an article, and the innermost element.
    stack: list[tuple[str, bool, bool, Element]] = []
    blocks, pieces, paths, open_names = [], [], {}, Counter()
    form_starts, form_chars = {}, {}
    at = number = whole = 0

    def close_block() -> None:
        nonlocal whole
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            _, out, _, element = stack[-1] if stack else ("", False, False, page)
            blocks.append((element, text, out))
            whole += len(text)

    def close_tags(start: int) -> None:
        for name, _, _, element in stack[start:]:
            open_names[name] -= 1
            if name not in INLINE:
                element.closed = number
                if name == "form":
                    form_chars[element] = whole - form_starts[element]
        del stack[start:]

    while at < len(html):
        found = TAG.search(html, at)
        pieces.append(html[at:found.start() if found else len(html)])
        if not found:
            break
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close_block()
        elif name in ("br", "img"):
            pieces.append(" ")
        if found[1]:
            if open_names[name]:
                close_tags(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name))
            continue
        if name not in INLINE:
            close_tags(_end_implied(stack, name))
        if name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name not in VOID:
            number += 1
            _, out, in_article, element = stack[-1] if stack else ("", False, False, page)
            out = _is_boilerplate(name, found[3], in_article) or out
            if name not in INLINE:
                path = paths.setdefault((element.path, name), len(paths) + 1)
                element = Element(element, name, path, number)
                form_starts[element] = whole
            stack.append((name, out, in_article or name in ("article", "main"), element))
            open_names[name] += 1
    close_block()
    close_tags(0)
    page.closed = number
    # A form is left out with all in it, unless it wraps most of the page.
    left_out: dict[Element | None, bool] = {None: False}
    for form in sorted(form_chars, key=lambda f: f.opened):
        left_out[form] = 2 * form_chars[form] <= whole or left_out[form.parent.form]
    return [(element.path, element, text) for element, text, out in blocks if not out and not left_out[element.form]]


def _end_implied(stack: list, name: str) -> int:
    """How many open tags stay: a new block ends an open paragraph; a list item, cell or row ends the one before it."""
    ends = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
            "tr": {"tr", "td", "th"}, "option": {"option"}}.get(name, set())
    around = {"ul", "ol", "dl", "table", "select"}
    stays = len(stack)
    for i in range(len(stack) - 1, -1, -1):
        if stack[i][0] == "p" or stack[i][0] in ends:
            stays = i
        elif stack[i][0] in around or stack[i][0] not in INLINE and not ends:
            break
    return stays


def _is_boilerplate(name: str, attributes: str, in_article: bool) -> bool:
    if name in NEVER or name == "header" and not in_article:
        return True
    if name in ("html", "body", "main", "article") or not attributes:
        return False
    words = {part.lower() for m in MARKING.finditer(attributes) for part in NAME_PART.findall(m[1] or m[2] or m[3] or "")}
    return bool(words & ASIDE_WORDS) or bool(words & FRAME_WORDS) and not words & ARTICLE_WORDS
