"""Parse an HTML page into block elements and their text runs.

A node's ID is a hash of the labels on its path, so the same part of a template has the same ID
on every page. Malformed markup is parsed on a best-effort basis, with no limit on nesting depth.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

ROOT = 0

# Layout elements. Siblings with the same label are distinguished by position.
_CONTAINERS = frozenset(
    "article aside center details dialog div fieldset figure footer form header main menu nav section "
    "table tbody td tfoot th thead tr".split()
)
# Body text elements. Siblings with the same label share one node.
_FLOW = frozenset(
    "address blockquote caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 li ol p pre summary ul".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE = _HEADINGS | {"blockquote", "p", "pre"}
# Elements whose children belong together and inherit the parent's branch instead of starting a new one.
_UNSPLITTABLE_TAGS = _FLOW | frozenset("table tbody tfoot thead tr".split())
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and ARIA roles that explicitly mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu navigation search".split()
)
# Words that suggest boilerplate when they start or end a class or id.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies footer header "
    "masthead menu nav navbar navigation newsletter notice pagination popup promo related share sidebar social "
    "sponsor sponsored subscribe".split()
)
_COMMENT_WORDS = frozenset(["comment", "comments"])
# Names that start or end with these describe a wrapper's topic or state, as in "has-sidebar" or "menu-open".
_MODIFIER_WORDS = frozenset("category has is layout no tag with without".split())
_STATE_WORDS = frozenset("allowed closed disabled enabled off on open".split())
# A header whose class or id starts with one of these contains the headline, as in "post-header".
_ARTICLE_WORDS = frozenset("article entry post story".split())

# Bit flags recording why an element may be boilerplate.
_DECLARED, _COMMENT, _FORM, _HINT = 1, 2, 4, 8

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{100,};?")


def hash_to_int64(text: str, seed: int = 0) -> int:
    """Return a hash of ``text`` that fits in a signed 64-bit column."""
    return xxh3_64_intdigest(text.encode(), seed) >> 1


class BlockRole(NamedTuple):
    """Features of a text block, derived from the markup.

    Attributes:
        only_hinted: whether a class or id hint is the only evidence that the block is boilerplate.
        in_article: whether the block is inside the page's explicitly marked article.
        running: whether the block is that article's main text: its headline, or text with no container
            or class of its own.
        prose: whether the block is a heading or a paragraph.
        branch: ID of the ancestor node that the block shares with its neighbours.
    """

    only_hinted: bool
    in_article: bool
    running: bool
    prose: bool
    branch: int


@dataclass(slots=True)
class _Element:
    tag: str
    node: int = ROOT
    parent: "_Element | None" = None
    hidden: bool = False
    own_marks: int = 0
    in_article: bool = False
    running: bool = False
    branch: int = ROOT
    marks: int = 0
    holds: set[str] = field(default_factory=set)
    siblings: dict[str, int] = field(default_factory=dict)

    def announce(self, landmark: str) -> None:
        """Record that this element and all its ancestors contain ``landmark``."""
        element = self
        while element and landmark not in element.holds:
            element.holds.add(landmark)
            element = element.parent


class PageStructure:
    """A parsed HTML page.

    ``parents`` maps each node to its parent, with parents listed before their children. ``styles`` maps each
    element's node to its child labels. ``blocks`` lists the text runs in document order as
    ``(node, text, is_boilerplate)`` tuples. Based on markup alone, a block is boilerplate if it has a
    boilerplate flag, is outside a marked article, or is mostly links on a page with no marked article.
    ``roles`` holds the :class:`BlockRole` of each block.
    """

    def __init__(self, html: str):
        self.parents: dict[int, int] = {}
        self.styles: dict[int, dict[str, None]] = {}
        self._elements = [_Element("")]
        self._open = self._elements[:]
        self._open_tags = Counter()
        self._runs = []
        self._pieces = []
        self._linked = 0
        self._in_link = False

        parts = _MARKUP.split(html)
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_run()

        self._clear_wrappers()
        has_article = any(
            element.in_article and not element.marks for element, *_ in self._runs
        )
        self.blocks, self.roles = [], []
        for element, node, text, mostly_links in self._runs:
            is_non_content = not element.in_article if has_article else mostly_links
            only_hinted = element.marks == _HINT and not (
                is_non_content or mostly_links
            )
            is_main_text = (
                element.running and element.tag in _FLOW and not element.marks
            )
            in_article = has_article and element.in_article
            self.blocks.append((node, text, bool(element.marks) or is_non_content))
            self.roles.append(
                BlockRole(
                    only_hinted,
                    in_article,
                    is_main_text,
                    element.tag in _PROSE,
                    element.branch,
                )
            )

    def _clear_wrappers(self) -> None:
        """Propagate boilerplate flags to descendants, except from elements that wrap the main content.

        The comment flag is cleared if the element contains a headline. The hint flag is cleared if it contains
        the longest text run along with a headline or an article. The form flag is cleared if it contains a
        headline or an article, or the longest run when every candidate run is flagged.
        """
        for element in self._elements[1:]:
            if "headline" in element.holds:
                element.own_marks &= ~_COMMENT
            element.marks = element.parent.marks | element.own_marks
        candidate_runs = [
            run
            for run in self._runs
            if not run[0].marks & (_DECLARED | _COMMENT) and not run[3]
        ]
        if candidate_runs:
            max(candidate_runs, key=lambda run: len(run[2]))[0].announce("longest")
        all_flagged = all(element.marks for element, *_ in candidate_runs)
        for element in self._elements[1:]:
            has_landmark = bool(element.holds - {"longest"})
            has_longest = "longest" in element.holds
            if has_landmark and has_longest:
                element.own_marks &= ~_HINT
            if element.own_marks & _FORM and (
                has_landmark or has_longest and all_flagged
            ):
                element.own_marks, all_flagged = element.own_marks & ~_FORM, False
            element.marks = element.parent.marks | element.own_marks

    def _add_text(self, text: str) -> None:
        if not self._open[-1].hidden:
            self._pieces.append(
                text := unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text))
            )
            self._linked += len(text.strip()) if self._in_link else 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID or tag in ("html", "body"):
            if tag in ("br", "hr"):
                self._add_text(" ")
            return
        self._in_link |= tag == "a"
        label, flags, is_hidden, is_article = _classify_tag(
            tag, attributes, self._open[-1].in_article
        )
        is_block = tag in _CONTAINERS or tag in _FLOW
        if not is_block and (attributes.endswith("/") or not (flags or is_hidden)):
            return
        if is_block or not is_hidden:
            self._end_run()
        while is_block and self._open[-1].tag in (
            "p",
            *_IMPLICITLY_CLOSED_TAGS.get(tag, ()),
        ):
            self._open_tags[self._open.pop().tag] -= 1

        parent = self._open[-1]
        if tag in _CONTAINERS:
            parent.siblings[label] = position = parent.siblings.get(label, 0) + 1
            label = f"{label}:{position}"
        node = self._child(parent, label)
        in_article = parent.in_article or is_article
        is_main_text = (
            is_article
            or parent.running
            and (label in _FLOW or tag in _HEADINGS or tag == "header")
        )
        branch = parent.branch if parent.tag in _UNSPLITTABLE_TAGS else parent.node
        element = _Element(
            tag,
            node,
            parent,
            parent.hidden or is_hidden,
            flags,
            in_article,
            is_main_text,
            branch,
        )
        if is_article or tag == "h1":
            element.announce("article" if is_article else "headline")
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if (
            tag in _CONTAINERS
            or tag in _FLOW
            or self._open_tags[tag]
            and not self._open[-1].hidden
        ):
            self._end_run()
        if depth := self._open_tags[tag]:
            while self._open_tags[tag] == depth:
                self._open_tags[self._open.pop().tag] -= 1

    def _end_run(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                element = next(
                    element for element in reversed(self._open) if not element.hidden
                )
                self._runs.append(
                    (
                        element,
                        self._child(element, "#text"),
                        text,
                        5 * self._linked >= 4 * len(text),
                    )
                )
            self._pieces, self._linked = [], 0

    def _child(self, parent: _Element, label: str) -> int:
        self.styles.setdefault(parent.node, {})[label] = None
        self.parents[node := hash_to_int64(label, parent.node)] = parent.node
        return node


def _classify_tag(
    tag: str, attributes: str, in_article: bool
) -> tuple[str, int, bool, bool]:
    """Classify a start tag, returning ``(label, boilerplate_flags, is_hidden, is_article)``."""
    # A header inside an article contains the headline, so it is not boilerplate.
    is_boilerplate = tag in _BOILERPLATE_TAGS and not (in_article and tag == "header")
    form_flag = _FORM * (tag == "form")
    if not attributes:
        return (
            tag,
            _DECLARED * is_boilerplate | form_flag,
            tag in _INVISIBLE,
            tag in ("article", "main"),
        )

    attr_values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    classes, ids, roles = (
        _tokenize_attribute(attr_values.get(name, ""))
        for name in ("class", "id", "role")
    )
    # Heading and section ids are usually title slugs, such as "related-work", so they are unreliable hints.
    non_slug_ids = [
        words
        for words in ids
        if tag not in _HEADINGS and (tag != "section" or len(words) == 1)
    ]
    hints = _BOILERPLATE_WORDS & _first_and_last_words(classes + non_slug_ids)
    if in_article or any(
        words[0] in _ARTICLE_WORDS and words[-1] == "header" for words in classes + ids
    ):
        is_boilerplate = is_boilerplate and tag != "header"
        hints = hints - {"header"}
    is_boilerplate |= attr_values.get("role") in _BOILERPLATE_ROLES
    is_comment = bool(_COMMENT_WORDS & _first_and_last_words(classes + ids))
    return (
        ".".join([tag, *sorted(map("-".join, classes + ids + roles))]),
        _DECLARED * is_boilerplate
        | _COMMENT * is_comment
        | form_flag
        | _HINT * bool(hints),
        tag in _INVISIBLE
        or "hidden" in attr_values
        or "display:none" in attr_values.get("style", "").replace(" ", ""),
        tag in ("article", "main") or attr_values.get("role") == "main",
    )


def _tokenize_attribute(attribute: str) -> list[list[str]]:
    """Split each name in an attribute into words. Digits are dropped, since templates use them to number posts."""
    return [
        words for name in attribute.split() if (words := re.findall("[a-z]+", name))
    ]


def _first_and_last_words(names: list[list[str]]) -> set[str]:
    relevant_names = (
        words
        for words in names
        if words[0] not in _MODIFIER_WORDS and words[-1] not in _STATE_WORDS
    )
    return {word for words in relevant_names for word in (words[0], words[-1])}
