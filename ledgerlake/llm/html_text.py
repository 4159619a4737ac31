"""Main text of web pages by tag-path ratios.

Text belongs to the path of block tags from the page's root to the place where it stands. An article's
paragraphs share a path that holds long, punctuated text in few nodes; menus and footers have paths of many
short nodes. Ratios are summed up by path, smoothed along the page, passed up to the enclosing element, and
cut at a share of the best. Elements that name themselves as menus, comments and the like are left out first,
unless they wrap the page's body.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)|<[!?/a-zA-Z][^>]*(?:>|\Z)""",
    re.S | re.I,
)
#: Tags inside a run of text; they neither end a block nor count in a path.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Elements that a new element of the same kind ends, if their end tag is missing.
SELF_ENDING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Blocks that can't stand inside a paragraph: they end it.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
#: Never text of the page.
CONTROLS = frozenset("button select datalist head".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form dialog menu".split())
LANDMARKS = ("article", "main")
#: Blocks that hold one paragraph, so that the text around them belongs to the enclosing element.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre figcaption caption".split())
#: How much more the ratios of text in an article or main element count.
LANDMARK_WEIGHT = 2
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|disqus|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|"
    r"newsletter|notice|popup|promo|promoted|related|replies|respond|share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
PUNCTUATION = re.compile(r"[.,;:!?。，！？]")
NEIGHBOURS = ((-2, 0.1), (-1, 0.2), (0, 0.4), (1, 0.2), (2, 0.1))


@dataclass
class Block:
    path: tuple[str, ...]
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    #: (place, kind, depth) of the elements around it that are landmarks or look like boilerplate, outermost first.
    marks: tuple[tuple[int, str, int], ...] = ()

    @property
    def home(self) -> tuple[str, ...]:
        """The path of the element whose text this block is part of."""
        return self.path[:-1] if self.path and self.path[-1] in PARAGRAPHS else self.path


def _kind(tag: str, attributes: str, path: tuple[str, ...]) -> str:
    """"control", "frame" for what looks like boilerplate, "article" or "main", or "" for other elements."""
    if tag in CONTROLS:
        return "control"
    if tag in BOILERPLATE_TAGS or tag == "header" and "article" not in path:
        return "frame"
    names = " ".join("".join(m) for m in NAMES.findall(attributes)) if "=" in attributes else ""
    named = bool(names and BOILERPLATE_NAMES.search(names))
    if tag in LANDMARKS:
        return "" if named else tag  # a comment can be an article too
    return "frame" if named and tag not in ("html", "body") else ""


def _without_frames(blocks: list[Block]) -> list[Block]:
    """The blocks outside boilerplate. An element that holds the page's longest article or main element, or most of
    its text, wraps the page's body, whatever its tag or name. On a page with an article, only text in further
    elements counts for that: a notice or footer can be longer than a short article."""
    size: dict[tuple[int, str, int], int] = defaultdict(int)
    inner: dict[tuple[int, str, int], int] = defaultdict(int)
    for b in blocks:
        plain = max(len(b.text) - b.linked, 0)
        for mark in b.marks:
            size[mark] += plain
            inner[mark] += plain if len(b.path) > mark[2] else 0
    total = sum(max(len(b.text) - b.linked, 0) for b in blocks)
    longest = {max((m for m in size if m[1] == kind), key=size.__getitem__, default=None) for kind in LANDMARKS} - {None}
    wrappers = {outer for b in blocks for i, mark in enumerate(b.marks) if mark in longest for outer in b.marks[:i]}
    held = inner if longest else size
    frames = {m for m in size if m[1] == "frame" and 2 * held[m] <= total and m not in wrappers}
    return [b for b in blocks if frames.isdisjoint(b.marks)]


def page_blocks(html: str) -> list[Block]:
    """The page's blocks of text in page order, without controls, menus and other parts that name themselves."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[int, str, int] | None]] = []  # open block elements and their marks
    path: tuple[str, ...] = ()
    hidden, links, block, at = False, 0, Block(()), 0

    def end_block() -> None:
        nonlocal block
        block.text = " ".join(unescape("".join(block.parts)).split())
        if block.text:
            blocks.append(block)
        block = Block(path, marks=tuple(mark for _, mark in stack if mark))

    def add(text: str) -> None:
        if text and not hidden:
            block.parts.append(text)
            block.linked += len(text) if links else 0

    for m in MARKUP.finditer(html):
        add(html[at : m.start()])
        at, tag = m.end(), (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if m[2] else 1
            elif tag == "br":
                add(" ")
            continue
        if m[2]:
            open_at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if open_at is not None:
                del stack[open_at:]
        else:
            while stack and (stack[-1][0] in SELF_ENDING.get(tag, ()) or stack[-1][0] == "p" and tag in ENDS_PARAGRAPH):
                stack.pop()
            if tag not in VOID:
                around = tuple(t for t, _ in stack)
                kind = _kind(tag, m[4], around)
                stack.append((tag, (m.start(), kind, len(stack) + 1) if kind else None))
        path, links = tuple(t for t, _ in stack), 0
        end_block()
        hidden = any(mark and mark[1] == "control" for _, mark in stack)
    add(html[at:])
    end_block()
    return _without_frames(blocks)


def content(blocks: list[Block], least: float = 0.25) -> list[Block]:
    """The blocks of the main text: those under elements whose path ratio is at least `least` of the best."""
    size: dict[tuple[str, ...], list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    for b in blocks:
        total = size[b.path]
        total[0] += max(len(b.text) - 2 * b.linked, 0)
        total[1] += len(PUNCTUATION.findall(b.text))
        total[2] += 1
    ratio = [size[b.path][0] / size[b.path][2] * (1 + size[b.path][1] / size[b.path][2]) for b in blocks]
    smooth = [sum(w * ratio[i + d] for d, w in NEIGHBOURS if 0 <= i + d < len(ratio)) for i in range(len(ratio))]
    fused: dict[tuple[str, ...], float] = defaultdict(float)
    for b, value in zip(blocks, smooth, strict=True):
        fused[b.home] += value * (LANDMARK_WEIGHT if any(tag in b.path for tag in LANDMARKS) else 1)
    best = max(fused.values(), default=0.0)
    chosen = {p for p, value in fused.items() if value >= least * best}
    # An article or main element with chosen text is content as a whole, but for other articles in it.
    whole = chosen | {p[: i + 1] for p in chosen for i, tag in enumerate(p) if tag in LANDMARKS}

    def belongs(b: Block) -> bool:
        return any(b.path[: len(p)] == p and "article" not in b.path[len(p) :] for p in whole)

    return [b for b in blocks if belongs(b) and (2 * b.linked <= len(b.text) or b.home in chosen and any(tag in b.path for tag in LANDMARKS))]


def main_text(html: str | None) -> str:
    """The page's main text, blocks joined by an empty line; "" for a null or empty page or one without text."""
    return "\n\n".join(b.text for b in content(page_blocks(html or "")))


def extract_text(df: DataFrame, html: str = "html", output: str = "text") -> DataFrame:
    """`df` with the main text of each whole page in column `output` (replacing one of that name)."""
    return df.withColumn(output, F.udf(main_text, "string", useArrow=True)(F.col(html)))
