"""Parse an HTML page into a tree of block elements, with runs of visible text as leaves."""

import re
from collections import Counter
from html.parser import HTMLParser

TEXT = "#text"
# Elements that start a new text block. All others are treated as inline.
BLOCK_TAGS = (
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul"
).split()
_BLOCK_TAG_SET = frozenset(BLOCK_TAGS)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that contain code, controls or fallback content rather than page text.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "caption"},
}

FURNITURE, COMMENTS, ARTICLE = 1, 2, 4
# Whole words in class, id and role attributes that indicate boilerplate, user comments or article content.
_LAYOUT_HINT_PATTERNS = {
    FURNITURE: r"(?:top|sub|side|main|site|page)?(?:nav|menu|header|footer)(?:bar)?|navigation|ad|adv|advert\w*|"
    r"adsense|adsby\w+|sponsored|promo|banner|sidebar|aside|widget|masthead|topbar|toolbar|breadcrumb|cookie\w*|"
    r"gdpr|popup|newsletter|subscribe|signup|login|searchbox|pagination|pager|complementary|contentinfo|cta",
    COMMENTS: r"comment|commentlist|disqus",
    ARTICLE: r"(?:main|page)?content|article(?:body)?|entry|post(?:body)?|story|main|body|text|prose",
}
# Ambiguous keywords that can indicate boilerplate or comments, but can also be the topic of an article section.
_TOPIC_HINT_PATTERNS = {
    FURNITURE: r"side|rail|foot|top|tags|meta|alert|sponsor|promotion|consent|notice|modal|subscription|search|share|"
    r"sharing|social|related|recommend(?:ed|ation)|trending|popular|copyright|legal|disclaimer|dialog",
    COMMENTS: r"discussion|reply|replies|respond|response|feedback",
}
_PARTS, _TOPICS = (
    {hint: re.compile(rf"\b(?:{pattern})s?\b") for hint, pattern in patterns.items()}
    for patterns in (_LAYOUT_HINT_PATTERNS, _TOPIC_HINT_PATTERNS)
)
# Matches names that describe an element's state or category rather than its purpose.
_STATE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|with|without|no|show|hide|tag|category)-\S+|\S+-(?:open|closed|enabled|disabled)(?!\S))"
)
_WORD_BREAK_PATTERN = re.compile(r"(?<=[a-z])(?=[A-Z])|[_\d]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_WHITESPACE_PATTERN = re.compile(r"[ \t-\r]{2,}|[\t-\r]")
# Used to truncate character references: eight digits already exceed Unicode, and int() rejects thousands of digits.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))


def _match_hint_flags(names: str, *pattern_sets: dict[int, re.Pattern]) -> int:
    normalized = _STATE_CLASS_PATTERN.sub(
        "", _WORD_BREAK_PATTERN.sub("-", names).lower()
    )
    return sum(
        {
            hint
            for patterns in pattern_sets
            for hint, pattern in patterns.items()
            if pattern.search(normalized)
        }
    )


def _extract_element_hints(
    attributes: dict[str, str | None], *id_patterns: dict[int, re.Pattern]
) -> int:
    """Return hint flags from class, role and id. The id may just repeat a heading, so it only uses ``id_patterns``."""
    names = " ".join(filter(None, map(attributes.get, ("class", "role"))))
    element_id = attributes.get("id")
    return (_match_hint_flags(names, _PARTS, _TOPICS) if names else 0) | (
        _match_hint_flags(element_id, *id_patterns) if element_id else 0
    )


class ParsedPage(HTMLParser):
    """An HTML page parsed into block nodes and text leaves.

    ``nodes`` holds (parent, depth, tag, hints, text length, link text length) in document order, with the
    root at index 0. ``texts`` maps each leaf's index to its text. Unclosed tags and duplicate end tags are
    repaired much as in a browser.
    """

    def __init__(self, html: str):
        super().__init__()
        self.nodes = [(-1, 0, "body", 0, 0, 0)]
        self.texts = {}
        # Stack of open elements: (tag, block index, is hidden, is in a link, inline hints within that block).
        self._open = [("", 0, False, False, 0)]
        self._counts = Counter()
        self._run = []
        self._linked = 0
        self._run_hints = 0
        # The latest article section's index, and the replacement hints to use if it starts with a heading.
        self._chapter, self._with_prose = (None, 0), set()
        self.feed(
            _LONG_CHARREF_PATTERN.sub(
                r"&#\1", html.removeprefix("\ufeff").replace("<![", "<!")
            )
        )
        self.close()
        self._end_run()

    def _end_run(self) -> None:
        if not self._run:
            return
        text = _WHITESPACE_PATTERN.sub(" ", "".join(self._run)).strip(" ")
        if text and not text.isspace():
            block = self._open[-1][1]
            self.texts[len(self.nodes)] = text
            depth = self.nodes[block][1] + 1
            link_chars = min(self._linked, len(text))
            self.nodes.append(
                (block, depth, TEXT, self._run_hints, len(text), link_chars)
            )
        self._run, self._linked = [], 0

    def _in_article(self, block: int) -> bool:
        """Return whether a block is in an <article>, has the article hint, or has its own paragraphs or headings."""
        return (
            bool(self._counts["article"] or self.nodes[block][3] & ARTICLE)
            or block in self._with_prose
        )

    def handle_data(self, data: str) -> None:
        _, _, is_hidden, in_link, hints = self._open[-1]
        if not is_hidden and (self._run or not data.isspace()):
            if not data.isspace():
                self._run_hints = self._run_hints & hints if self._run else hints
            self._run.append(data)
            self._linked += in_link * len(data)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAG_SET:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                current_tag := self.nodes[self._open[-1][1]][2]
            ) == "p" or current_tag in tags_to_close:
                self.handle_endtag(current_tag)
        elif tag == "a" and self._open[-1][0] == "a":
            self.handle_endtag("a")
        _, block, is_hidden, in_link, hints = self._open[-1]
        if not is_hidden and (tag in _BLOCK_TAG_SET or tag in ("br", "hr")):
            self._end_run()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = dict(attrs)
        explicitly_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        is_hidden = is_hidden or explicitly_hidden or tag in _NON_CONTENT_TAGS
        element_hints = (
            _extract_element_hints(
                attributes, *(() if tag in _HEADING_TAGS else (_PARTS, _TOPICS))
            )
            if attributes
            else 0
        )
        if tag == "p" or tag in _HEADING_TAGS:
            self._with_prose.add(block)
        if tag == "section" and self._in_article(block):
            self._chapter = len(self.nodes), _extract_element_hints(attributes, _PARTS)
        elif tag in _HEADING_TAGS and self._chapter[0] == block == len(self.nodes) - 1:
            self.nodes[block] = (*self.nodes[block][:3], self._chapter[1], 0, 0)
        if tag in _BLOCK_TAG_SET:
            self.nodes.append(
                (block, self.nodes[block][1] + 1, tag, element_hints, 0, 0)
            )
            self._open.append((tag, len(self.nodes) - 1, is_hidden, in_link, 0))
        else:
            self._open.append(
                (
                    tag,
                    block,
                    is_hidden,
                    in_link or (tag == "a" and "href" in attributes),
                    hints | element_hints,
                )
            )
        self._counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not self._open[-1][2]:
            self._end_run()
        while self._counts[tag]:
            open_tag, _, is_hidden, _, _ = self._open[-1]
            if open_tag in _BLOCK_TAG_SET and not is_hidden:
                # A misnested inline end tag, such as </b>, does not close the enclosing block.
                if tag not in _BLOCK_TAG_SET and tag != "a":
                    return
                self._end_run()
            self._open.pop()
            self._counts[open_tag] -= 1
            if open_tag == tag:
                return
