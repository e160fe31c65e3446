"""Tokenize HTML into tags and text nodes annotated with their structural context. Any string is accepted."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Void elements have no content; inline elements do not end a text block.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_ELEMENTS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr picture "
    "q rp rt ruby s samp select small source span strike strong sub sup svg time tt u var wbr".split()
)

# Roles by tag name. Unlisted tags default to "inline" or "layout".
_ELEMENT_ROLES = {
    **dict.fromkeys(
        "p br pre blockquote h1 h2 h3 h4 h5 h6 hgroup figure figcaption".split(),
        "paragraph",
    ),
    **dict.fromkeys(
        "ul ol li dl dt dd table caption thead tbody tfoot tr th td".split(), "list"
    ),
}

# Fraction of an element's text score credited to its parent, so the parent of several sections outscores each of them.
_PARENT_SHARE = 0.65

# Explicit article markup is trusted unless another element's text score is over this many times higher.
_TRUST = 3

# Weight of text inside an element whose class or id has a weak boilerplate hint.
_DOUBTED_SHARE = 0.3

# Elements that are implicitly closed by the next start tag of the same name.
_IMPLICITLY_CLOSED_ELEMENTS = frozenset("a dd dt li option p td th tr".split())

# Boilerplate indicators: tag names, ARIA roles, and words in a class or id.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
_BOILERPLATE_ARIA_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs comment commentlist "
    "comments consent cookie cookies copyright disqus foot footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply respond share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Generic words ignored in a class or id, as in "share-buttons". Any other extra word makes the match a weak hint.
_FILLER_WORDS = frozenset(
    "area bar block bottom box buttons container global inner left links list main media page post posts primary "
    "right section site slot top unit user wrap wrapper".split()
)
# Words indicating that a class describes a state or a topic, as in "has-sidebar" and "tag-advertising".
_QUALIFIER_WORDS = frozenset(
    "category closed disabled enabled has no open tag with without".split()
)

# Words that identify an article's own header, as in "entry-header", and elements that may wrap a whole page.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_WRAPPER_ELEMENTS = frozenset("article div form section table td".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1(?=[\s/>])[^>]*>?|\Z))
      | <(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_UNSPACED_SCRIPT_PATTERN = re.compile(
    f"[{chr(0x0E00)}-{chr(0x109F)}{chr(0x2E80)}-{chr(0x9FFF)}]{{2}}"
)
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{8})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Token(NamedTuple):
    """A tag or text node, whose ``role`` is "paragraph", "list", "link", "inline" or "layout".

    ``zone`` is "furniture" for boilerplate. Other tokens are "article" or "outside" on pages with trusted article
    markup. On other pages they are "core" inside the element with the highest text score and "rest" outside it, or
    "margin" if no boilerplate was found. ``mention`` is a weak boilerplate hint: a boilerplate word within a longer
    class or id of an enclosing element, as in "related-work".
    """

    kind: str
    zone: str
    role: str
    size: int = 0
    text: str = ""
    ends_block: bool = True
    in_core: bool = False
    mention: str = ""


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: "_Element | None"
    block: "_Element | None" = None
    layout: "_Element | None" = None
    in_link: bool = False
    in_article: bool = False
    in_main: bool = False
    in_core: bool = False
    in_mark: bool = False
    furniture: bool = False
    mention: str = ""
    prose: float = 0
    holds_content: bool = False
    holds_title: bool = False
    n_words: int = 0
    n_link_words: int = 0

    @property
    def holder(self) -> "_Element":
        """The container that groups this element's text with sibling paragraphs, lists and tables."""
        return (
            self.block.parent.block
            if _ELEMENT_ROLES.get(self.block.name) == "paragraph"
            else self.layout
        )

    @property
    def role(self) -> str:
        """The element's role, which is "link" only if the link density of its block exceeds 50%."""
        if 2 * self.block.n_link_words > self.block.n_words:
            return "link"
        return (
            "inline"
            if self.name in _INLINE_ELEMENTS
            else _ELEMENT_ROLES.get(self.name, "layout")
        )


def _get_boilerplate_hints(
    name: str, attributes: dict[str, str]
) -> tuple[set[str], set[str]]:
    """Return an element's strong boilerplate hints and its weak hints (partial class or id matches)."""
    hints = {name} & _BOILERPLATE_ELEMENTS | {
        attributes.get("role", "").lower()
    } & _BOILERPLATE_ARIA_ROLES
    weak_hints = set()
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        hints.add("hidden")
    # Ignore the id of a heading or paragraph, since it tends to repeat the element's text.
    labels = attributes.get("class", "").split() + [attributes.get("id", "")] * (
        _ELEMENT_ROLES.get(name) != "paragraph"
    )
    for label in labels:
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(label)}
        if not words & _QUALIFIER_WORDS:
            matches = (
                words - {"header"} if words & _ARTICLE_WORDS else words
            ) & BOILERPLATE_WORDS
            (weak_hints if words - matches - _FILLER_WORDS else hints).update(matches)
    return hints, weak_hints


def _unescape_html(text: str) -> str:
    """Decode character references, truncating decimal ones to eight digits, which is already out of Unicode range."""
    return unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text) if "&#" in text else text)


def _count_words(text: str) -> int:
    """Count the words in ``text``. In scripts written without spaces, two characters count as one word."""
    return len(text.split()) + (
        0 if text.isascii() else len(_UNSPACED_SCRIPT_PATTERN.findall(text))
    )


class _ElementTree:
    """An incrementally built element tree that tracks which elements are still open."""

    def __init__(self):
        self.root = self.current = _Element("", None)
        self.root.block = self.root.layout = self.root
        self.elements: list[_Element] = []
        self._n_open: Counter[str] = Counter()

    def close(self, name: str) -> _Element:
        """Close the innermost open element with this name, along with any unclosed descendants."""
        closed = self.current
        while self._n_open[name]:
            closed, self.current = self.current, self.current.parent
            self._n_open[closed.name] -= 1
            if closed.name == name:
                break
        return closed

    def open(self, name: str, raw_attrs: str) -> _Element:
        if name not in _INLINE_ELEMENTS and name != "br":
            self.close("p")
        if name in _IMPLICITLY_CLOSED_ELEMENTS and self.current.name == name:
            self.close(name)
        parent = self.current
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        is_main = name == "main" or attributes.get("role") == "main"
        element = _Element(
            name,
            parent,
            in_link=parent.in_link or name == "a",
            holds_title=name == "h1",
        )
        element.block = parent.block if name in _INLINE_ELEMENTS else element
        element.layout = (
            parent.layout
            if name in _INLINE_ELEMENTS or name in _ELEMENT_ROLES
            else element
        )
        element.in_article, element.in_main = (
            parent.in_article or name == "article",
            parent.in_main or is_main,
        )
        if name not in ("html", "body") and (
            attributes or name in _BOILERPLATE_ELEMENTS
        ):
            # An article's header contains its title, so it is not boilerplate.
            exempt = {"header"} if parent.in_article or parent.in_main else set()
            hints, weak_hints = _get_boilerplate_hints(name, attributes)
            element.furniture, element.mention = bool(hints - exempt), min(
                weak_hints - exempt, default=""
            )
        if is_main or (name == "h1" and element.in_article):
            self._mark_content(element)
        self.elements.append(element)
        if name not in _VOID_ELEMENTS and not (raw_attrs.endswith("/") and name != "a"):
            self.current = element
            self._n_open[name] += 1
        return element

    def settle(self, text_nodes: list[tuple[_Element, int]]) -> bool:
        """Score and classify elements from text node word counts. Return whether trusted article markup was found."""
        for element, n_words in text_nodes:
            element.n_words += n_words
            element.n_link_words += n_words * element.in_link
        for element in reversed(self.elements):
            element.parent.n_words += element.n_words
            element.parent.n_link_words += element.n_link_words
            element.parent.holds_title |= element.holds_title
        for element in self.elements:
            wraps_page = (
                element.holds_title
                and element.name in _WRAPPER_ELEMENTS
                and 2 * element.n_words > self.root.n_words
            )
            element.furniture = element.parent.furniture or (
                element.furniture and not wraps_page
            )

        scores, penalized = Counter({self.root: 0}), set()
        for element in self.elements:
            if element.mention or element.parent in penalized:
                penalized.add(element)
        for element, n_words in text_nodes:
            if not element.furniture:
                text_score = n_words * (_DOUBTED_SHARE if element in penalized else 1)
                container = element.holder
                element.prose += text_score
                scores[container] += text_score * (not element.in_link)
                scores[container.parent] += (
                    _PARENT_SHARE * text_score * (not element.in_link)
                )
        del scores[None]
        for element in reversed(self.elements):
            element.parent.prose += element.prose
        core = max(scores, key=scores.get)
        article = self._trusted_mark(max(scores.values()))
        self._hand_down(core, article)
        return article is not None

    def _trusted_mark(self, max_score: float) -> _Element | None:
        """Return the top-scoring article, falling back to the main element, or None if both score too low to trust."""
        articles = [element for element in self.elements if element.name == "article"]
        for candidates in (
            articles,
            [element for element in self.elements if element.in_main],
        ):
            best = max(candidates, key=lambda element: element.prose, default=None)
            if best and _TRUST * best.prose > max_score:
                return best
        return None

    def _hand_down(self, core: _Element, article: _Element | None) -> None:
        """Clear weak hints on the main content element and its ancestors, then propagate context to descendants."""
        core.in_core, container = True, article or core
        container.in_mark = article is not None
        while container:
            container.mention, container = "", container.parent
        for element in self.elements:
            element.in_core |= element.parent.in_core
            element.in_mark |= element.parent.in_mark and (
                element.name != "article" or element.parent.in_article
            )
            element.mention = element.parent.mention or element.mention

    @staticmethod
    def _mark_content(element: _Element | None) -> None:
        """Mark an element and its ancestors as content, not boilerplate, even a page-wide form or an unclosed menu."""
        while element and not element.holds_content:
            element.holds_content, element.furniture, element = (
                True,
                False,
                element.parent,
            )


def tokenize(html: str) -> list[Token]:
    """Return tags and text nodes in order, decoding character references and dropping scripts, styles and comments."""
    tree = _ElementTree()
    parts = _MARKUP_PATTERN.split(html)
    nodes: list[tuple[_Element, str | None, str]] = [
        (tree.current, None, _unescape_html(parts[0]))
    ]
    for slash, name, raw_attrs, trailing_text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if name:
            name = name.lower()
            nodes.append(
                (tree.close(name) if slash else tree.open(name, raw_attrs), name, "")
            )
        if trailing_text:
            nodes.append((tree.current, None, _unescape_html(trailing_text)))

    word_counts = [_count_words(content) for _, _, content in nodes]
    text_nodes = [
        (element, n_words)
        for (element, _, _), n_words in zip(nodes, word_counts)
        if n_words
    ]
    has_article = tree.settle(text_nodes)
    has_boilerplate = any(element.furniture for element, _ in text_nodes)

    tokens = []
    for (element, name, content), n_words in zip(nodes, word_counts):
        if element.furniture:
            zone = "furniture"
        elif has_article:
            zone = "article" if element.in_mark else "outside"
        else:
            zone = (
                "core" if element.in_core else "rest" if has_boilerplate else "margin"
            )
        context = element.in_core, element.mention
        if name is None:
            tokens.append(
                Token(
                    "word", zone, element.block.role, n_words, content, False, *context
                )
            )
        else:
            tokens.append(
                Token(
                    "tag",
                    zone,
                    element.role,
                    1,
                    "",
                    name not in _INLINE_ELEMENTS,
                    *context,
                )
            )
    return tokens
