"""Parse HTML into elements and text blocks, each labelled with a role (its DOM path)."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import xxhash

# Matches a comment, an element without visible text, a start or end tag, or a declaration. Each may
# be truncated at the end of the page.
MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|[!?][^>]*(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
SERIAL_NUMBER = re.compile(r"[-_]\d+|\d{3,}")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# HTML tag categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark "
    "nobr q s samp select small span strike strong sub sup svg time tt u var wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg".split()
)
# Open elements that each start tag implicitly closes. Non-inline tags also close a paragraph.
IMPLIED_END_TAGS = {
    "body": {"head"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies share sharing "
    "sidebar social sponsor sponsored subscribe".split()
)
# Classes with these prefixes describe a state or topic rather than the element's purpose.
MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")


def token_key(parent_key: int, content: str) -> int:
    """Return a 63-bit hash of an element's name or a block's text, seeded with its parent's key."""
    return xxhash.xxh3_64_intdigest(content.encode(), parent_key) >> 1


class Role:
    """A DOM path from the page root. Elements with the same path share a role.

    The ``furniture`` attribute is true for boilerplate elements.
    """

    def __init__(
        self, parent: Role | None = None, tag="", name="", is_boilerplate=False
    ):
        self.parent = parent
        self.tag = tag
        self.furniture = is_boilerplate
        self.key = (
            token_key(parent.key, f"<{tag} {name} {is_boilerplate}") if parent else 0
        )
        self.depth = parent.depth + 1 if parent else 0
        self._by_markup: dict[tuple, Role] = {}
        self._by_identity: dict[tuple, Role] = {}

    def child(self, tag: str, attributes: str) -> Role:
        if (role := self._by_markup.get((tag, attributes))) is None:
            identity = _identify_element(tag, attributes)
            role = self._by_identity.get(identity) or Role(self, *identity)
            self._by_markup[tag, attributes] = self._by_identity[identity] = role
        return role


class Block(NamedTuple):
    role: Role
    text: str
    unlinked_chars: int

    @property
    def key(self) -> int:
        return token_key(self.role.key, f" {self.text}")


class Page:
    """The ``elements`` and non-empty text ``blocks`` of any string, parsed leniently as HTML.

    Roles are created under ``root``, which pages can share to reuse cached roles. An end tag closes
    every element opened since its matching start tag. Unmatched end tags are ignored.
    """

    def __init__(self, html: str, root: Role):
        self.elements: list[Role] = []
        self.blocks: list[Block] = []
        self._role, self._open = root, Counter()
        self._pieces = []
        self._linked_chars = 0
        self._in_link = False
        self._muted = 0
        parts = MARKUP.split(html)
        for text, slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._read(text)
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._read(parts[-1])
        self._end_block()

    def _read(self, text: str) -> None:
        if not self._muted:
            self._pieces.append(unescape(text))
            if self._in_link:
                self._linked_chars += len(text)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in INLINE_TAGS:
            # Inline elements do not end a block. They are only recorded if their text is excluded.
            self._in_link |= tag == "a"
            # Inside <pre>, a class such as "comment" is only syntax highlighting.
            has_class = "class" in attributes and self._role.tag != "pre"
            may_be_boilerplate = (
                tag in BOILERPLATE_TAGS or has_class or "hidden" in attributes
            )
            if (
                may_be_boilerplate
                and tag not in VOID_TAGS
                and not attributes.endswith("/")
            ):
                if (role := self._role.child(tag, attributes)).furniture:
                    self._enter(role)
            return
        self._end_block()
        if tag not in VOID_TAGS:
            while self._role.tag == "p" or self._role.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._leave()
            self._enter(self._role.child(tag, attributes))

    def _end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open[tag]:
            while self._leave() != tag:
                pass

    def _enter(self, role: Role) -> None:
        self._role = role
        self._open[role.tag] += 1
        self._muted += role.tag in INLINE_TAGS
        self.elements.append(role)

    def _leave(self) -> str:
        tag = self._role.tag
        if tag in INLINE_TAGS:
            self._muted -= 1
        else:
            self._end_block()
        self._role = self._role.parent
        self._open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._pieces and not self._muted:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._role, text, max(0, len(text) - self._linked_chars))
                )
            self._pieces, self._linked_chars = [], 0


def _identify_element(tag: str, attributes: str) -> tuple[str, str, bool]:
    """Return an element's tag, a name distinguishing it from siblings, and a boilerplate flag."""
    attrs = {
        name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(attributes)
    }
    names = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
    if tag in ("html", "body"):
        return tag, "", False
    semantic_names = " ".join(
        name for name in names if not name.startswith(MODIFIER_PREFIXES)
    )
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "")
        or any(
            part.lower() in BOILERPLATE_NAMES
            for part in NAME_PART.findall(semantic_names)
        )
    )
    return tag, SERIAL_NUMBER.sub("", names[0]) if names else "", is_boilerplate
