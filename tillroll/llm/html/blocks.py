"""Parse HTML into a sequence of leaves: the text segments that a browser would render as blocks."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Maps each page region to the tag names and class, id or role keywords that identify it.
REGION_KEYWORDS = {
    "article": "article articlebody content entry main post story",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toc toolbar",
    "header": "header masthead topbar",
    "footer": "colophon contentinfo copyright footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert banner consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "form": "fieldset form login newsletter search signup subscribe",
    "comments": "comment comments discussion disqus replies reply respond responses",
    "trimmings": "author byline meta share sharing social tags",
}
# Block-level elements. All others are treated as inline.
BLOCK_TAGS = """
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul
""".split()
_BREAK_TAGS = frozenset(["br", "hr"])
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as body text. Raw text content is not parsed as markup either.
_RAW_TEXT_TAGS = "iframe noembed noframes script style textarea title".split()
_HIDDEN_TAGS = frozenset(
    [
        *_RAW_TEXT_TAGS,
        *"audio button canvas datalist noscript object select svg template video".split(),
    ]
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Unterminated markup matches through to the end of the page, so nothing is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
    | <(?P<closing>/?) (?P<tag>[A-Za-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}

TAG_BIT = {tag: 1 << i for i, tag in enumerate(BLOCK_TAGS)}
REGION_BIT = {region: 1 << i for i, region in enumerate(REGION_KEYWORDS)}
_REGION_BIT_BY_KEYWORD = {
    word: REGION_BIT[region]
    for region, words in REGION_KEYWORDS.items()
    for word in words.split()
}
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" and "tag-cookies" describe a page, not a region.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# These are not valid code points, and Python raises an error when parsing integers with thousands of digits.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Element(NamedTuple):
    """An open HTML element. Tag and region sets are stored as bitmasks."""

    tag: str = ""
    # The id, nesting depth and tag bit of the innermost block element, which may be this element.
    block: int = 0
    depth: int = 0
    own_tag: int = 0
    path_tags: int = 0
    path_regions: int = 0
    nearest_regions: int = 0
    linked: bool = False
    unseen: bool = False


class Leaf(NamedTuple):
    text: str
    link_share: float
    element: Element
    # The lowest common block-level ancestor of this leaf and the previous one.
    joint: Element


def _detect_regions(tag: str, attributes: dict[str, str]) -> int:
    regions = _REGION_BIT_BY_KEYWORD.get(tag, 0)
    for name in ("class", "id", "role"):
        if value := attributes.get(name):
            for part in _NAME_PART_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", value)
            ):
                regions |= _REGION_BIT_BY_KEYWORD.get(part.lower(), 0)
    return regions


class _LeafBuilder:
    """Tracks the stack of open elements, tolerating missing and unmatched end tags at any nesting depth."""

    def __init__(self):
        self.leaves: list[Leaf] = []
        self._open = [Element()]
        self._open_tags = Counter()
        self._blocks = 0
        self._joint = self._open[0]
        self._runs: list[tuple[str, Element]] = []

    def end_leaf(self) -> None:
        if not self._runs:
            return
        runs, self._runs = self._runs, []
        raw_text = "".join([run for run, _ in runs])
        if text := " ".join(raw_text.split()):
            link_chars = sum([len(run) for run, element in runs if element.linked])
            _, element = max(runs, key=lambda pair: len(pair[0].strip()))
            self.leaves.append(
                Leaf(text, link_chars / len(raw_text), element, self._joint)
            )
            self._joint = element

    def _close_innermost(self) -> Element:
        closed = self._open.pop()
        self._open_tags[closed.tag] -= 1
        if self._open[-1].depth < self._joint.depth:
            self._joint = self._open[-1]
        return closed

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _VOID_TAGS:
            if tag in _BREAK_TAGS and not self._open[-1].unseen:
                self.end_leaf()
            return
        if bit := TAG_BIT.get(tag, 0):
            self.end_leaf()
            if (
                self._open[-1].own_tag == TAG_BIT["p"]
                and self._open[-1].tag not in _HIDDEN_TAGS
            ):
                self.close("p")
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_innermost()
        parent = self._open[-1]
        regions = 0 if tag in ("html", "body") else _detect_regions(tag, attributes)
        hidden = (
            "hidden" in attributes
            or "style" in attributes
            and _DISPLAY_NONE_PATTERN.search(attributes["style"])
        )
        self._blocks += 1
        block_fields = (
            (self._blocks, parent.depth + 1, bit)
            if bit
            else (parent.block, parent.depth, parent.own_tag)
        )
        path_fields = (
            parent.path_tags | bit,
            parent.path_regions | regions,
            regions or parent.nearest_regions,
        )
        is_invisible = parent.unseen or tag in _HIDDEN_TAGS or bool(hidden)
        self._open.append(
            Element(
                tag,
                *block_fields,
                *path_fields,
                parent.linked or tag == "a",
                is_invisible,
            )
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in TAG_BIT:
            self.end_leaf()
        elif self._open[-1].tag in TAG_BIT and tag not in _HIDDEN_TAGS:
            # An inline end tag never closes a block element.
            return
        if self._open_tags[tag]:
            while self._close_innermost().tag != tag:
                pass

    def add_text(self, source: str) -> None:
        if source and not self._open[-1].unseen:
            self._runs.append(
                (
                    unescape(
                        _OVERLONG_CHAR_REF_PATTERN.sub(
                            "\N{REPLACEMENT CHARACTER}", source
                        )
                    ),
                    self._open[-1],
                )
            )


def leaves(html: str) -> list[Leaf]:
    """Return the leaves in document order, with character references decoded and whitespace collapsed.

    Accepts any string. The standard library parser fails on some inputs and takes quadratic time on others.
    """
    builder, position = _LeafBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups("")
        if closing:
            builder.close(tag.lower())
        elif tag := tag.lower():
            builder.open(
                tag,
                {
                    name.lower(): value.strip("\"'")
                    for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
                },
            )
            if attributes.endswith("/") and tag in _HIDDEN_TAGS:
                builder.close(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    builder.add_text(html[position:])
    builder.end_leaf()
    return builder.leaves
