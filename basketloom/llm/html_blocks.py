"""Parse a possibly malformed HTML page into text blocks and their containers."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Elements that may contain an article.
_CONTAINER_TAGS = frozenset("article center div form main section td".split())
# Elements that end a text block. All others are treated as inline.
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6
    header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
)
# Void elements, plus the structural html, head and body elements.
_UNTRACKED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
# Tags, and keywords in a class, id or role, that mark noise (boilerplate).
_NOISE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
_NOISE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disqus footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social sponsor
    sponsored subscribe topbar""".split()
)
# A class such as "has-sidebar" or "tag-social" describes the page, not the element.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_SUFFIX = re.compile(r"[-_]?\d.*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Every alternative accepts end of input, so no text is scanned twice.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+"""
_TOKEN = re.compile(
    rf"""([^<]+)
    |<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\2\b[^>]*+>?|\Z)
    |<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
    |<!--.*?(?:-->|\Z)
    |<[!?/][^>]*+>?
    |(<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
# Python's int() rejects thousands of digits, and eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Outside an article, a link-only list with at least this many entries is treated as a menu.
_MENU_ENTRIES = 3
# Containers nested deeper than this are merged into their parent.
_MAX_DEPTH = 48
# The fraction of a container's score propagated to its parent, and score multipliers for semantic tags.
_SCORE_DECAY = 0.75
_TAG_WEIGHTS = {"article": 2.0, "main": 1.25}


@dataclass(slots=True)
class Container:
    """An element spanning the blocks from ``start`` to ``stop`` (exclusive).

    ``path`` joins the tag and first class of each container from the root, without page-specific
    numeric suffixes. ``prose`` is a character count that down-weights deeply nested and link text.
    """

    path: str
    tag: str
    depth: int
    start: int
    stop: int = 0
    prose: float = 0.0

    @property
    def score(self) -> float:
        """The content score. Higher means more likely to be the article."""
        return self.prose * _TAG_WEIGHTS.get(self.tag, 1.0)


class _Element(NamedTuple):
    """An open element, with its start tag's token index (``number``) and counts of preceding blocks and containers."""

    tag: str
    container: Container
    block_tag: str = ""
    noise: bool = False
    in_form: bool = False
    number: int = -1
    n_blocks: int = 0
    n_containers: int = 0


def _is_noise(
    tag: str, attributes: dict[str, str], in_article: bool, wraps_article: bool
) -> bool:
    if not attributes:
        return tag in _NOISE_TAGS or (tag == "header" and not in_article)
    names = _MODIFIER_CLASS.sub(
        "", " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    )
    words = (
        set()
        if wraps_article or tag == "main"
        else {word.lower() for word in _WORD.findall(names)}
    )
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style", "")
    )
    # Keep a header inside an article, since it contains the headline.
    is_page_header = (tag == "header" or "header" in words) and not in_article
    return bool(
        tag in _NOISE_TAGS or is_hidden or is_page_header or words & _NOISE_WORDS
    )


def _path_segment(tag: str, attributes: dict[str, str]) -> str:
    names = attributes.get("class", "").split() or attributes.get("id", "").split()
    name = _NUMERIC_SUFFIX.sub("", names[0]).lower()[:40] if names else ""
    return f"{tag}.{name}" if name else tag


@dataclass
class Page:
    """A parsed page: text blocks in document order, excluding obvious noise, and containers, outermost first."""

    blocks: list[str] = field(default_factory=list)
    containers: list[Container] = field(
        default_factory=lambda: [Container("body", "body", 0, 0)]
    )


class _PageParser:
    """Single-pass HTML parser. ``wrappers`` holds the token indices of start tags exempt from noise keyword checks."""

    def __init__(self, wrappers: frozenset[int] = frozenset()) -> None:
        self.wrappers = wrappers
        self.page = Page()
        self.open = [_Element("", self.page.containers[0])]
        self.n_open: Counter[str] = Counter()
        self.line: list[str] = []
        self.n_linked = 0
        self.end_of_prose = 0
        self.has_headline = False
        # Ancestors of the first <main> and the first article <h1> found inside noise.
        self.around: dict[str, frozenset[int]] = {}

    def read(self, tokens: list[tuple[str, ...]]) -> Page:
        for token_index, (text, _, closing, tag, attributes, bracket) in enumerate(
            tokens
        ):
            if text or bracket:
                self.text(text or bracket)
            elif closing:
                self.end(tag.lower())
            elif tag:
                self.start(tag.lower(), attributes, token_index)
        self.end_block()
        while len(self.open) > 1:
            self.close_innermost()
        self.page.containers[0].stop = len(self.page.blocks)
        return self.page

    def misjudged_wrappers(self) -> frozenset[int]:
        """Return the token indices of the article's ancestors if it was skipped as noise. Call after ``read``."""
        landmarks = ["main"] if self.has_headline else ["main", "h1"]
        return frozenset(
            token_index for tag in landmarks for token_index in self.around.get(tag, ())
        )

    def text(self, text: str) -> None:
        element = self.open[-1]
        if not (element.noise or element.in_form):
            self.line.append(unescape(text))
            if self.n_open["a"]:
                self.n_linked += len(self.line[-1].strip())

    def end_block(self) -> None:
        if self.line:
            if block := " ".join("".join(self.line).split()):
                self.page.blocks.append(block)
                self.open[-1].container.prose += len(block) - 0.9 * min(
                    self.n_linked, len(block)
                )
                if self.n_linked < len(block) - block.count(" "):
                    self.end_of_prose = len(self.page.blocks)
            self.line, self.n_linked = [], 0

    def start(self, tag: str, raw_attrs: str, token_index: int) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                unclosed := self.open[-1].block_tag
            ) == "p" or unclosed in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(unclosed)
        elif tag == "br":
            self.text(" ")
        if tag in _UNTRACKED_TAGS or (raw_attrs.endswith("/") and tag != "a"):
            return
        _, container, block_tag, is_noise, in_form, *_ = self.open[-1]
        if not is_noise:
            attrs = (
                {
                    name.lower(): "".join(value)
                    for name, *value in _ATTRIBUTE.findall(raw_attrs)
                }
                if raw_attrs
                else {}
            )
            is_noise = _is_noise(
                tag, attrs, self.n_open["article"] > 0, token_index in self.wrappers
            )
            self.has_headline |= tag == "h1" and not is_noise
            # Some sites wrap the whole page in a form.
            in_form = tag == "form" or (in_form and tag not in _TAG_WEIGHTS)
            if tag in _CONTAINER_TAGS and not is_noise and container.depth < _MAX_DEPTH:
                path = f"{container.path}/{_path_segment(tag, attrs)}"
                container = Container(
                    path, tag, container.depth + 1, len(self.page.blocks)
                )
                self.page.containers.append(container)
        elif tag not in self.around and (
            tag == "main" or (tag == "h1" and self.n_open["article"])
        ):
            self.around[tag] = frozenset(element.number for element in self.open)
        position = token_index, len(self.page.blocks), len(self.page.containers)
        self.open.append(
            _Element(
                tag,
                container,
                tag if tag in _BLOCK_TAGS else block_tag,
                is_noise,
                in_form,
                *position,
            )
        )
        self.n_open[tag] += 1

    def end(self, tag: str) -> None:
        """Close the element and any unclosed descendants. An inline end tag does not close a block element."""
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self.n_open[tag] and (
            tag in _BLOCK_TAGS
            or tag in _NOISE_TAGS
            or self.open[-1].tag not in _BLOCK_TAGS
        ):
            if self.close_innermost() == tag:
                break

    def close_innermost(self) -> str:
        element = self.open.pop()
        self.n_open[element.tag] -= 1
        if (parent := self.open[-1].container) is not element.container:
            element.container.stop = len(self.page.blocks)
            parent.prose += _SCORE_DECAY * element.container.prose
        only_links = (
            self.end_of_prose
            <= element.n_blocks
            <= len(self.page.blocks) - _MENU_ENTRIES
        )
        if only_links and element.tag in ("ol", "ul") and not self.n_open["article"]:
            del (
                self.page.blocks[element.n_blocks :],
                self.page.containers[element.n_containers :],
            )
        return element.tag


def read_page(html: str) -> Page:
    """Parse a page in linear time, decoding character references and collapsing whitespace."""
    tokens, parser = (
        _TOKEN.findall(_LONG_CHAR_REFERENCE.sub(r"&#\1", html)),
        _PageParser(),
    )
    page = parser.read(tokens)
    # A class such as "content-sidebar-wrap" matches a noise keyword, so reparse if it turns out to wrap the article.
    return (
        _PageParser(wrappers).read(tokens)
        if (wrappers := parser.misjudged_wrappers())
        else page
    )
