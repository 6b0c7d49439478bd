"""Generate synthetic training pages with known labels by inserting corpus text into randomized site layouts.

Crawled pages with semantic markup do not generalize to pages without it. Synthetic pages mark regions by
tag, by class or not at all, which forces the labeller to also learn from length, links and neighbouring leaves.
"""

import html
import random
import re
from collections.abc import Callable, Sequence

from tillroll.llm.html.blocks import REGION_KEYWORDS

# A private-use character that prefixes each main text leaf.
MAIN_TEXT_MARKER = "\ue000"

# Probabilities that a site marks a region with a semantic tag and, failing that, with a descriptive class.
_MARKUP_STYLES = [(1, 1), (1, 1), (0.6, 1), (0, 1), (0.7, 0.6), (1, 0), (0, 0), (0, 0)]
_GENERIC_CONTAINER_PATTERN = re.compile(r'<(?:div|section) class="box">')
_SEMANTIC_TAG_BY_REGION = {
    "article": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
# Typical boilerplate text for each region.
_BOILERPLATE_PHRASES = {
    "menu": [
        "Home",
        "About us",
        "News",
        "Contact",
        "Sign in",
        "Skip to content",
        "Next",
        "Previous",
    ],
    "footer": [
        "© All rights reserved.",
        "Copyright © 2024",
        "Privacy policy",
        "Terms of use",
        "Imprint",
    ],
    "sidebar": [
        "Related articles",
        "Most read",
        "You may also like",
        "Archives",
        "Categories",
    ],
    "notice": [
        "We use cookies to improve your experience.",
        "By using this site you accept our use of cookies.",
    ],
    "advert": ["Advertisement", "Sponsored", "Buy now and save!", "Special offer"],
    "form": [
        "Subscribe to our newsletter",
        "Your email address",
        "Search",
        "Leave a reply",
    ],
    "comments": ["Comments", "3 comments", "Reader comments", "Join the discussion"],
    "trimmings": ["Share this article", "Share", "Print", "Tags:", "Posted by admin"],
}


class SyntheticPageGenerator:
    """Generates HTML pages from ``words``, the corpus tokens in their original order."""

    def __init__(self, words: Sequence[str], seed: int):
        self._words = (
            words
            or " ".join(
                phrase
                for phrases in _BOILERPLATE_PHRASES.values()
                for phrase in phrases
            ).split()
        )
        self._random = random.Random(seed)
        self._by_tag = self._by_name = 0.0

    def page(self) -> str:
        self._by_tag, self._by_name = self._random.choice(_MARKUP_STYLES)
        if self._chance(0.08):
            return self._random.choice(["{}", "<body>{}</body>"]).format(
                self._story(bare=True)
            )
        main = (
            ""
            if self._by_name == 1 and self._chance(0.05)
            else self._region("article", self._story())
        )
        left = self._some(0.2, self._sidebar, self._advert, self._menu)
        right = self._some(
            0.35,
            self._trimmings,
            self._advert,
            self._comments,
            self._sidebar,
            self._form,
        )
        top = self._some(0.15, self._notice) + self._some(
            0.55, self._header, self._menu
        )
        top += self._some(0.25, self._notice, self._advert)
        bottom = self._some(0.85, self._footer) + self._some(0.15, self._notice)
        if self._chance(0.2):
            rows = (
                "".join(map(self._cell, row))
                for row in ([top], [left, main, right], [bottom])
            )
            return f"<body><table><tr>{'<tr>'.join(rows)}</table></body>"
        return f"<body>{self._wrapped(top + self._wrapped(left + main + right) + bottom)}</body>"

    def _cell(self, content: str) -> str:
        """Wrap content in a layout table cell, stripping generic containers if the site has no descriptive classes."""
        return self._in(
            "td",
            (
                _GENERIC_CONTAINER_PATTERN.sub("", content)
                if self._by_name == 0
                else content
            ),
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(
            build()
            for build in self._random.sample(builders, len(builders))
            if self._chance(probability)
        )

    def _several(self, min_count: int, max_count: int, build: Callable[[], str]) -> str:
        return "".join(
            build() for _ in range(self._random.randint(min_count, max_count))
        )

    def _in(self, tags: str, content: str) -> str:
        tag = self._random.choice(tags.split())
        return f"<{tag}>{content}</{tag}>"

    def _wrapped(self, content: str) -> str:
        named = (
            ['<div id="content">{}</div>', "<main>{}</main>"]
            if self._by_name == 1
            else []
        )
        plain = [
            "{}",
            "{}",
            "{}",
            "<div>{}</div>",
            "<div><div>{}</div></div>",
            "<table><tr><td>{}</td></tr></table>",
        ]
        misleading = ["<form>{}</form>", '<div class="content-sidebar-wrap">{}</div>']
        return self._random.choice(
            misleading if named and self._chance(0.05) else plain + named
        ).format(content)

    def _region(self, region: str, content: str) -> str:
        if (
            region in _SEMANTIC_TAG_BY_REGION
            and self._chance(self._by_tag)
            or region == "form"
            and self._chance(0.7)
        ):
            return self._in(_SEMANTIC_TAG_BY_REGION[region], content)
        css_class = (
            self._random.choice(REGION_KEYWORDS[region].split())
            if self._chance(self._by_name)
            else "box"
        )
        if css_class != "box" and self._chance(0.2):
            css_class = self._random.choice(
                [f"main-{css_class}", f"post-{css_class}", f"{css_class}-content"]
            )
        tag = self._random.choice(["div", "div", "div", "section"])
        return f'<{tag} class="{css_class}">{content}</{tag}>'

    def _text(self, min_words: int, max_words: int, region: str | None = None) -> str:
        if region and self._chance(0.5):
            return self._random.choice(_BOILERPLATE_PHRASES[region])
        n_words = round(min_words * (max_words / min_words) ** self._random.random())
        start = self._random.randrange(len(self._words))
        text = " ".join(
            self._words[(start + i) % len(self._words)] for i in range(n_words)
        )
        return html.escape(text + "." * (n_words > 7 and self._chance(0.8)))

    def _links(
        self, min_links: int, max_links: int, max_words: int, region: str
    ) -> str:
        item, wrapper = self._random.choice(
            [("<li>{}</li>", "<ul>{}</ul>"), ("{} ", "<p>{}</p>"), ("{} | ", "{}")]
        )
        return wrapper.format(
            self._several(
                min_links,
                max_links,
                lambda: item.format(f"<a>{self._text(1, max_words, region)}</a>"),
            )
        )

    def _menu(self) -> str:
        return self._region("menu", self._links(1, 8, 2, "menu"))

    def _header(self) -> str:
        name = self._in("h1 div div p", self._in("a span", self._text(1, 4)))
        return self._region(
            "header",
            name
            + self._some(0.4, lambda: self._in("p div", self._text(3, 8)), self._menu),
        )

    def _footer(self) -> str:
        legal_text = self._in(
            "p div span address", "© " * self._chance(0.6) + self._text(3, 30, "footer")
        )
        return self._region(
            "footer",
            self._some(0.4, lambda: self._links(2, 5, 3, "footer")) + legal_text,
        )

    def _sidebar(self) -> str:
        teaser = self._some(0.4, lambda: self._in("p div", self._text(6, 40)))
        if self._by_tag == 1 and self._chance(0.3):
            teaser = self._in("article", teaser)
        heading = self._some(
            0.7, lambda: self._in("h2 h3 h4", self._text(1, 3, "sidebar"))
        )
        return self._region(
            "sidebar",
            heading + teaser + self._links(0 if teaser else 2, 5, 9, "sidebar"),
        )

    def _notice(self) -> str:
        link = self._some(0.5, lambda: f" <a>{self._text(1, 2)}</a>")
        return self._region(
            "notice", self._in("p span", self._text(6, 35, "notice") + link)
        )

    def _advert(self, tags: str = "a p span span") -> str:
        max_words = 40 if self._by_name == 1 else 20
        return self._region(
            "advert", self._in(tags, self._text(1, max_words, "advert"))
        )

    def _form(self) -> str:
        return self._region(
            "form",
            self._several(
                1, 3, lambda: self._in("p label h3 div", self._text(1, 12, "form"))
            ),
        )

    def _trimmings(self) -> str:
        text_only = self._by_name == 1 and self._chance(0.5)
        content = (
            self._in("p span", self._text(2, 10, "trimmings"))
            if text_only
            else self._links(2, 4, 2, "trimmings")
        )
        return self._region("trimmings", content)

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "li", "article" if self._by_name == 1 else "div"]
        )
        has_author = self._by_name < 1 or self._chance(0.6)
        has_reply_link = self._chance(0.4)

        def build_comment() -> str:
            author = (
                self._in("div p h4", self._in("a b span", self._text(1, 4)))
                * has_author
            )
            body = self._in("p p div", self._text(4, 70))
            return self._in(
                tag, author + body + "<div><a>Reply</a></div>" * has_reply_link
            )

        heading = self._some(
            0.7, lambda: self._in("h2 h3", self._text(1, 3, "comments"))
        )
        return self._region("comments", heading + self._several(1, 5, build_comment))

    def _main(self, tags: str, min_words: int, max_words: int) -> str:
        """Build a main text leaf from a tag list or template. Short leaves get links only in a marked-up article."""
        text = self._text(min_words, max_words)
        if self._chance(0.15) and (len(text) > 80 or self._by_name == 1):
            text += f" <a>{self._text(1, 5)}</a>"
        return (
            tags.format(MAIN_TEXT_MARKER + text)
            if "{}" in tags
            else self._in(tags, MAIN_TEXT_MARKER + text)
        )

    def _story_part(self, paragraph: str, bare: bool) -> str:
        def build_row() -> str:
            return self._in(
                "tr", self._several(2, 3, lambda: self._main("td td th", 1, 5))
            )

        def build_ad() -> str:
            """Build an in-article ad, which needs a class or a link to be distinguishable from a paragraph."""
            return self._advert() if self._by_name == 1 else self._advert("a")

        weights = {
            lambda: self._main(paragraph, 15, 150): 50,
            lambda: self._main(paragraph, 1, 15): 20,
            lambda: self._main("h2 h2 h3 h4 h5 h6", 1, 8)
            + self._main(paragraph, 10, 80): 8,
            lambda: self._in(
                "ul ol", self._several(2, 5, lambda: self._main("li", 1, 20))
            ): 4,
            lambda: self._in(
                "blockquote section div details",
                self._several(1, 3, lambda: self._main("p", 5, 60)),
            ): 4,
            lambda: self._main("pre blockquote", 3, 40): 2,
            lambda: self._in("figure", self._main("figcaption", 3, 15)): 1,
            lambda: self._in("dl", self._main("dt", 1, 3) + self._main("dd", 3, 25)): 1,
            lambda: self._in(
                "table", self._in("tbody span", self._several(1, 3, build_row))
            ): 2,
            lambda: self._some(0.3, build_ad, build_ad, self._sidebar, self._form): (
                0 if bare else 7
            ),
        }
        return self._random.choices(list(weights), list(weights.values()))[0]()

    def _story(self, bare: bool = False) -> str:
        if bare and self._chance(0.3):
            return self._several(1, 3, lambda: self._main("span", 1, 60) + "<br>")
        paragraph = self._random.choice(
            ["p", "p", "p", "p", "div", "<div><p>{}</p></div>", "{}<br><br>"]
        )
        title = self._some(0.85, lambda: self._main("h1 h1 h1 h2", 1, 14))
        if not bare:
            title += self._some(0.2, self._trimmings)
            if self._by_tag == 1 and self._chance(0.25):
                title = self._in("header", title)
        max_parts = self._random.choice([0, 2, 6, 6, 12, 25])
        body = self._main(paragraph, 1 if bare or self._by_name == 1 else 20, 150)
        body += self._several(0, max_parts, lambda: self._story_part(paragraph, bare))
        if self._chance(0.25):
            body = self._in("div section", body)
        boilerplate = self._some(
            0.12,
            self._trimmings,
            self._comments,
            self._footer,
            self._notice,
            self._menu,
        )
        return title + body + boilerplate * (not bare and self._by_name == 1)
