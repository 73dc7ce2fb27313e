"""Parse HTML into lines of text, each linked to its enclosing block element."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe|template)(?=[\s>])[^>]*+(?<!/)
        .*?(?:</(?P=raw)\s*>|\Z)
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | [!?][^>]*+>?
    )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set(
    "article aside center div footer form header main nav section td".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = {
    *_CONTAINER_TAGS,
    *HEADING_TAGS,
    *"""address blockquote body br caption dd details dialog dl dt fieldset figcaption figure hr
    html li menu ol p pre summary table tbody tfoot th thead tr ul""".split(),
}

# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Tags and class, id or role keywords that identify boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_IGNORED_TAGS = set("audio button canvas label object select svg video".split())
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle adslot advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog discussion disqus foot footer gdpr legal login masthead menu menubar modal nav
    navbar navigation newsletter notice pager pagination popup promo rail recommended related
    replies reply search share sharing side sidebar signup social sponsor sponsored subscribe tags
    toolbar topbar widget widgets""".split()
)
_CONTENT_NAMES = set("article content entry main post story".split())

# These keywords can name either a sidebar or a wrapper around both the sidebar and the article.
_LAYOUT_WORDS = set("rail side sidebar".split())

# Modifier classes such as `has-sidebar` or `tag-cookies` describe an article, not boilerplate.
_MODIFIER_WORDS = set(
    "category closed disabled enabled has no open tag with without".split()
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with text and landmark statistics aggregated over its subtree."""

    tag: str
    parent: "Element | None" = None
    style: str = ""
    role: str = ""
    may_frame: bool = False
    landmarks: int = 0
    block: "Element | None" = None
    container: "Element | None" = None
    depth: int = 0
    linked: bool = False
    unread: bool = False
    chars: int = 0
    inner_article_chars: int = 0
    lines: int = 0
    holds_headline: bool = False
    holds_main: bool = False


@dataclass(slots=True)
class Line:
    """The text between two block boundaries, with its non-link character count."""

    block: Element
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""

    @property
    def chars(self) -> int:
        return max(0, len(self.text) - self.link_chars)


def strip_markup(page: str) -> tuple[list[Line], list[Element]]:
    """Return a page's non-empty text lines and its elements, both in document order.

    Accepts any string: unmatched end tags are ignored, and unclosed elements end with their parent.
    """
    parser = _PageParser()
    position = 0
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            parser.add_text(page[position : match.start()])
        position = match.end()
        if match["closing"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
    parser.add_text(page[position:])

    for line in parser.lines:
        line.text = " ".join("".join(line.parts).split())
        line.block.chars += line.chars
        line.block.lines += bool(line.text)
    for element in reversed(parser.elements[1:]):
        element.parent.chars += element.chars
        article_chars = (
            element.chars if element.tag == "article" else element.inner_article_chars
        )
        element.parent.inner_article_chars += article_chars
        element.parent.lines += element.lines
        element.parent.landmarks += element.landmarks
        element.parent.holds_headline |= element.holds_headline or element.tag == "h1"
        element.parent.holds_main |= element.holds_main or element.role == "main"
    return [line for line in parser.lines if line.text], parser.elements


class _PageParser:
    """Builds the element tree from a page's tags and collects its text into lines."""

    def __init__(self):
        self._current = Element("")
        self._current.block = self._current.container = self._current
        self._open_tags = Counter()
        self._line: Line | None = None
        self.elements = [self._current]
        self.lines: list[Line] = []

    def add_text(self, text: str) -> None:
        if self._current.unread:
            return
        if self._line is None:
            self._line = Line(self._current.block)
            self.lines.append(self._line)
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
        self._line.parts.append(text)
        if self._current.linked:
            self._line.link_chars += len(" ".join(text.split()))

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._line = None
            while tag != "br" and self._current.block.tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.close(self._current.block.tag)
        if (
            tag in _VOID_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        ):
            return

        parent = self._current
        element = Element(tag, parent, *_classify_element(tag, attributes))
        element.block = element if is_block else parent.block
        element.container = element if tag in _CONTAINER_TAGS else parent.container
        element.depth = parent.depth + (tag in _CONTAINER_TAGS)
        element.linked = parent.linked or (tag == "a" and "href" in attributes.lower())
        # In a code block, a class such as `comment` is only used for syntax highlighting.
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        is_inline_boilerplate = (
            element.role == "clutter" and not is_block and not in_code
        )
        element.unread = (
            parent.unread or element.role == "unread" or is_inline_boilerplate
        )
        self.elements.append(element)
        self._open_tags[tag] += 1
        self._current = element

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._line = None
        while self._open_tags[tag]:
            closed, self._current = self._current, self._current.parent
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                break


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[str, str, bool, bool]:
    """Return an element's CSS class, role, possible-wrapper flag and content-landmark flag."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    css_class = attrs.get("class", "")
    # A heading's id is a slug of its text (e.g. `related-work`) and does not indicate its role.
    element_id = "" if tag in HEADING_TAGS else attrs.get("id", "")
    names = f"{css_class} {element_id} {attrs.get('role', '')}".split()
    words = set()
    for name in names:
        parts = {part.lower() for part in _NAME_PART.findall(name)}
        if not parts & _MODIFIER_WORDS:
            words |= parts

    role = _infer_role(tag, attrs, names, words)
    may_be_wrapper = tag == "form" or (
        tag == "div" and words & _BOILERPLATE_WORDS <= _LAYOUT_WORDS
    )
    is_landmark = (
        tag == "h1" or role in ("article", "main") or bool(words & _CONTENT_NAMES)
    )
    return (
        css_class,
        role,
        role == "clutter" and may_be_wrapper,
        role != "clutter" and is_landmark,
    )


def _infer_role(
    tag: str, attrs: dict[str, str], names: list[str], words: set[str]
) -> str:
    """Infer a role from markup: `unread`, `clutter`, `header`, `article`, `main` or empty."""
    aria_role = attrs.get("role", "")
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    if tag in ("html", "body"):
        return ""
    if tag in _IGNORED_TAGS or is_hidden or _INVISIBLE.search(attrs.get("style", "")):
        return "unread"
    if "main" in (tag, aria_role):
        return "main"
    if tag in _BOILERPLATE_TAGS or (
        words & _BOILERPLATE_WORDS and names[0] not in _CONTENT_NAMES
    ):
        return "clutter"
    if tag == "header" or (
        "header" in words and not words & {"article", "entry", "post"}
    ):
        return "header"
    if "article" in (tag, aria_role) or attrs.get("itemprop") == "articleBody":
        return "article"
    return ""
