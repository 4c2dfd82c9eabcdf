"""Per-page HTML parsing for the site style tree: nodes, text blocks and article extraction."""

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from itertools import groupby

import xxhash

# Block-level elements, which end the current text block.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre
    section summary table td th tr ul""".split()
)
# Void elements, and structural elements common to every page.
_NON_NESTING_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Elements whose content is skipped because it is neither markup nor prose.
_RAW_TEXT_TAGS = frozenset(
    "iframe noscript script style template textarea title".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Containers that are identified by sibling position when they have no class.
_CONTAINER_TAGS = frozenset("div section table td tr ul".split())
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button dialog footer form header label menu nav select svg video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply share
    sidebar social sponsor sponsored subscribe widget""".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMBER = re.compile(r"\d+")
_OVERLONG_REFERENCE = re.compile(r"&#\d{20,};?")

# Elements beyond these depth and sibling position limits share a node. No text is lost.
_MAX_DEPTH = 32
_PLACES = 8
# Numbers are normalized before hashing in blocks up to this length, such as dates and counters.
_LABEL_CHARS = 80


@dataclass(eq=False, slots=True)
class _Node:
    """A group of page elements with the same path of tags and classes."""

    label: str
    ancestors: list["_Node"]
    role: str | None = None
    furniture: bool = False
    children: dict[str, "_Node"] = field(default_factory=dict)
    child_labels: list[str] = field(default_factory=list)
    containers: dict[str, int] = field(default_factory=dict)
    features: dict[int, int] = field(default_factory=dict)
    link_chars: int = 0


class _PageParser:
    """A lenient single-pass HTML parser that implicitly closes unclosed elements."""

    def __init__(self, markup: str):
        self.nodes = [_Node("", [])]
        self.blocks: list[tuple[_Node, str]] = []
        self._open: list[tuple[str, _Node, str]] = [("", self.nodes[0], "")]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._text: list[str] = []

        position = 0
        while match := _MARKUP.search(markup, position):
            self._add_text(markup[position : match.start()])
            position = match.end()
            tag = (match[2] or "").lower()
            if match[1]:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS:
                end_match = re.compile(f"</{tag}", re.IGNORECASE).search(
                    markup, position
                )
                position = end_match.start() if end_match else len(markup)
            elif tag:
                self._start(tag, match[3])
        self._add_text(markup[position:])
        self._end_block()

    def _add_text(self, raw_text: str) -> None:
        if not raw_text:
            return
        if "&#" in raw_text:
            raw_text = _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", raw_text)
        text = html.unescape(raw_text)
        self._text.append(text)
        if self._depths["a"] and not self._depths["h1"]:
            self._open[-1][1].link_chars += len(" ".join(text.split()))

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            node = self._open[-1][1]
            feature = _hash(
                _NUMBER.sub("0", text) if len(text) <= _LABEL_CHARS else text
            )
            node.features[feature] = node.features.get(feature, 0) + len(text)
            self.blocks.append((node, text))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (block := self._open[-1][2]) == "p" or block in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._end(block)
        elif tag == "br":
            self._text.append(" ")
        elif tag == "a":
            self._end("a")
            if "href" not in attributes.lower():
                return
        if tag in _NON_NESTING_TAGS or (tag == "svg" and attributes.endswith("/")):
            return

        _, node, block = self._open[-1]
        classes, role, hints = _classify_element(tag, attributes)
        if hints and any(ancestor.role for ancestor in (*node.ancestors, node)):
            hints.discard("header")
        if tag in _BLOCK_TAGS or hints:
            self._end_block()
            node, block = self._child(node, tag, classes, role, bool(hints)), tag
        self._depths[tag].append(len(self._open))
        self._open.append((tag, node, block))

    def _child(
        self,
        parent: _Node,
        tag: str,
        classes: str,
        role: str | None,
        is_boilerplate: bool,
    ) -> _Node:
        position = 0
        if tag == "article" or (tag in _CONTAINER_TAGS and not classes):
            position = parent.containers[tag] = min(
                parent.containers.get(tag, 0) + 1, _PLACES
            )
        label = f"{tag} {classes} {role} {is_boilerplate} {position}"
        parent.child_labels.append(label)
        if len(parent.ancestors) >= _MAX_DEPTH and (
            parent.furniture or not is_boilerplate
        ):
            return parent
        if label not in parent.children:
            parent.children[label] = _Node(
                label, [*parent.ancestors, parent], role, is_boilerplate
            )
            self.nodes.append(parent.children[label])
        return parent.children[label]

    def _end(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        _, node, block = self._open[depth]
        if block == tag:
            self._end_block()
        elif node is not self._open[-1][1]:
            # Close the inline element, but keep the blocks that started inside it open.
            self._depths[tag].pop()
            self._open[depth] = ("", node, block)
            return
        while len(self._open) > depth:
            if closed_tag := self._open.pop()[0]:
                self._depths[closed_tag].pop()


def read_page(site: str, markup: str) -> dict:
    """Parse a page into ``nodes`` and text ``blocks``, in document order.

    A node's id is a hash of its site and path, so pages of the same site can be merged by id.
    ``path`` lists the ids from the root to the node, ``style`` is a hash of its child sequence,
    and ``noise_chars`` counts its characters that are link text or marked as boilerplate.
    """
    page = _PageParser(markup.lstrip("\N{BYTE ORDER MARK}"))
    _unflag_content_wrappers(page.nodes)
    node_ids: dict[_Node, int] = {}
    nodes = []
    for node in page.nodes:
        path = [*node.ancestors, node]
        parent_key = node_ids[node.ancestors[-1]] if node.ancestors else site
        node_ids[node] = _hash(f"{parent_key} {node.label} {node.furniture}")
        num_chars = sum(node.features.values())
        is_boilerplate = any(path_node.furniture for path_node in path)
        nodes.append(
            {
                "node": node_ids[node],
                "path": [node_ids[path_node] for path_node in path],
                "role": node.role,
                "is_title": node.role == "headline"
                and any(n.role for n in node.ancestors),
                "style": _hash(
                    "/".join(label for label, _ in groupby(node.child_labels))
                ),
                "noise_chars": (
                    num_chars if is_boilerplate else min(node.link_chars, num_chars)
                ),
                "features": list(node.features.items()),
            }
        )
    return {
        "nodes": nodes,
        "blocks": [(node_ids[node], text) for node, text in page.blocks],
    }


def extract_article_text(nodes: list[dict], blocks: list[dict]) -> str:
    """Concatenate the text blocks of a pruned page that belong to its article.

    Use the article element that contains the headline, or else the one with the most text, and
    fall back to the main element. If the page has neither, use the subtree that contains both the
    headline and the longest text. If the article has no headline, prepend the preceding one.
    """
    paths = {node["node"]: node["path"] for node in nodes}
    roles = {node["node"]: node["role"] for node in nodes}
    node_chars: Counter[int] = Counter()
    for block in blocks:
        node_chars[block["node"]] += len(block["text"])
    subtree_chars: Counter[int] = Counter()
    for node, num_chars in node_chars.items():
        for path_node in paths[node]:
            subtree_chars[path_node] += num_chars
    headline_ancestors = {
        n for node in node_chars if roles[node] == "headline" for n in paths[node][:-1]
    }

    article_root = None
    total_chars = node_chars.total()
    for role in ("article", "main"):
        # Skip teasers, which may be marked up as articles but have no headline and little text.
        candidates = [
            n
            for n in subtree_chars
            if roles[n] == role
            and (n in headline_ancestors or 4 * subtree_chars[n] >= total_chars)
        ]
        if candidates:
            article_root = max(
                candidates, key=lambda n: (n in headline_ancestors, subtree_chars[n])
            )
            break
    else:
        body = max(
            (n for n in node_chars if roles[n] != "headline"),
            key=node_chars.get,
            default=None,
        )
        article_root = next(
            (n for n in reversed(paths.get(body, [])) if n in headline_ancestors), None
        )

    headline, texts = [], []
    for block in blocks:
        if article_root is None or article_root in paths[block["node"]]:
            texts.append(block["text"])
        elif (
            not texts
            and article_root not in headline_ancestors
            and roles[block["node"]] == "headline"
        ):
            headline = [block["text"]]
    return "\n\n".join(headline + texts)


def _classify_element(tag: str, attributes: str) -> tuple[str, str | None, set[str]]:
    """Return an element's classes, its role in the article (if any) and its boilerplate hints."""
    role = {"article": "article", "main": "main", "h1": "headline"}.get(tag)
    hints = {tag} & _BOILERPLATE_TAGS
    if not attributes:
        return "", role, hints
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if values.get("role") in ("article", "main"):
        role = values["role"]
    classes = f"{values.get('class', '')} {values.get('id', '')}".strip()
    if tag in _BLOCK_TAGS:
        names = _MODIFIER.sub("", f"{classes} {values.get('role', '')}")
        hints |= {
            word.lower() for word in _NAME_WORD.findall(names)
        } & _BOILERPLATE_WORDS
    if "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")):
        hints.add("hidden")
    # Normalize long numbers: they are post or user ids and would stop a site's pages from merging.
    return re.sub(r"\d{3,}", "0", classes), role, hints


def _unflag_content_wrappers(nodes: list[_Node]) -> None:
    """Clear the boilerplate flag on content wrappers, such as a form or a "sidebar-layout".

    A wrapper contains the headline or main element, and most of the page's prose.
    """
    prose_chars: Counter[_Node] = Counter()
    content_ancestors = set()
    for node in nodes:
        num_chars = (
            0
            if node.role == "headline"
            else sum(node.features.values()) - node.link_chars
        )
        for path_node in (*node.ancestors, node):
            prose_chars[path_node] += num_chars
        if node.role in ("headline", "main"):
            content_ancestors.update(node.ancestors)
    for node in content_ancestors:
        if 2 * prose_chars[node] > prose_chars[nodes[0]] and not node.label.startswith(
            "header "
        ):
            node.furniture = False


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63
