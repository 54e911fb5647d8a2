"""Extract a web page's main text using tag-path ratios (Wu et al., "Web news extraction via path ratios", 2013).

An article's paragraphs share one tag path from the root and are rich in text and punctuation, while
menus and notices sit on other paths with little of either. Text length and punctuation are summed per
path, fused into one score and smoothed across neighboring paths. Paths above a threshold are treated
as content. Classifying whole paths preserves even an article's shortest lines. Class names and
``article`` tags only weight the scores, so a large enough difference in ratios overrides them.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, field
from itertools import dropwhile, islice, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from assaylake.llm.batches import make_batch_function, map_texts
from assaylake.llm.markup import (
    BLOCK_TAGS,
    VOID_TAGS,
    attributes,
    normalize_text,
    tokens,
)

# Tags and ARIA roles that explicitly mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
# Words in a class name or id that suggest boilerplate.
_BOILERPLATE_WORDS = (
    "ad ads adsbygoogle adsense advert advertisement adverts breadcrumb breadcrumbs comment comments disclaimer disqus"
    " footer masthead nav newsletter pager pagination popup promo replies sidebar signup sponsored subscribe toolbar"
    " topbar widget".split()
)
# These count only alone or with layout words, since "side-effects" and "related-work" are content sections.
_AMBIGUOUS_WORDS = (
    "advertising alert banner consent cookie cookies copyright foot gdpr menu modal navigation notice notices"
    " recommended related reply share sharing side social sponsor".split()
)
_POSITION_WORDS = "bottom global left main mobile page primary reader right secondary site sticky sub top user".split()
_CONTAINER_WORDS = (
    "area article articles bar block box btn button buttons col column container content entry form icon icons info"
    " inner item items link links list media message panel post posts section slot stories text this tools unit"
    " warning wrap wrapper".split()
)
# Allow a position prefix and a container suffix, as in "leftsidebar" and "commentlist".
_FURNITURE_NAME, _EVERYDAY_NAME = (
    re.compile(
        f"(?:{'|'.join(_POSITION_WORDS)})?(?:{'|'.join(words)})(?:{'|'.join(_CONTAINER_WORDS)})?"
    )
    for words in (_BOILERPLATE_WORDS, _AMBIGUOUS_WORDS)
)
_LAYOUT_WORDS = frozenset(_POSITION_WORDS + _CONTAINER_WORDS)
_COMMENTS_HEADING = re.compile(
    r"(?:[0-9]+|readers?'?|user) (?:comments?|replies|responses?)|comments \([0-9]+\)|leave a (?:comment|reply)"
)
# A class such as "has-sidebar" or "tag-cookies" describes the page rather than the element.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_WRAPPER_TAGS = frozenset("article div form main".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset("blockquote dd dt li p pre".split())
_RECORD_DEPTH = 3
_ROOT_TAGS = ("", "html", "body")
# Maps a start tag to (open tags it implicitly closes, ancestor tags that bound the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_NUMBER = re.compile(r"[0-9]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")
_SENTENCE_ENDS = tuple(".!?…。！？")
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")


@dataclass(frozen=True)
class PathRules:
    """Parameters for scoring tag paths.

    A path is content if its smoothed score is at least ``threshold`` times the best score. ``spread`` is
    the width, in tree levels, of the Gaussian kernel that propagates scores to neighboring paths.

    ``outside_article`` weights paths outside the ``article`` or ``main`` element containing the title, and
    ``furniture_name`` weights paths under a boilerplate name such as "sidebar". Either penalty is dropped
    if a penalized path still scores best.

    Articles are expected to start below their title. A path's weight is halved at ``title_reach``
    characters from the title and is ``above_title`` if it only occurs earlier, while paragraphs next to the
    title are boosted by ``beside_title``. A path whose link density exceeds ``max_link_share`` is a menu.
    """

    threshold: float = 0.4
    spread: float = 0.6
    outside_article: float = 0.1
    furniture_name: float = 0.05
    title_reach: int = 60
    above_title: float = 0.1
    beside_title: float = 2.0
    max_link_share: float = 0.7


@dataclass(eq=False)
class _Path:
    """A path of tags and class names, with aggregate statistics for the text blocks directly on it."""

    parent: "_Path | None" = None
    tag: str = ""
    named: bool = False
    furniture: bool = False
    suspect: bool = False
    header: bool = False
    article: bool = False
    children: dict[tuple, "_Path"] = field(default_factory=dict)
    elements: int = 0
    blocks: int = 0
    length: int = 0
    link_length: int = 0
    punctuation: int = 0
    sentences: int = 0

    def upwards(self) -> Iterator["_Path"]:
        path = self
        while path:
            yield path
            path = path.parent


class _Element(NamedTuple):
    """An open element, with flags for text that is hidden, in a link, or in suspected inline boilerplate."""

    tag: str
    path: _Path
    hidden: bool = False
    in_link: bool = False
    suspect: bool = False


def _is_boilerplate_name(name: list[str]) -> bool:
    keywords = [
        word
        for word in map(str.lower, name)
        if word not in _LAYOUT_WORDS and not word.isdigit()
    ]
    return (
        any(map(_FURNITURE_NAME.fullmatch, keywords))
        or bool(keywords)
        and all(map(_EVERYDAY_NAME.fullmatch, keywords))
    )


def _classify_element(
    tag: str, attr_text: str
) -> tuple[str, bool, bool, bool, bool, bool]:
    """Return an element's path segment and its boilerplate, suspected boilerplate, header, article and hidden flags."""
    attrs = attributes(attr_text) if attr_text else {}
    # Ignore heading ids, which repeat the heading text. Strip digits from other ids so that list items share a path.
    element_id = "" if tag in _HEADING_TAGS else _NUMBER.sub("", attrs.get("id", ""))
    names = (
        []
        if tag in _ROOT_TAGS
        else map(_NAME_WORD.findall, f"{attrs.get('class', '')} {element_id}".split())
    )
    names, role = list(filter(_MODIFIER_WORDS.isdisjoint, names)), attrs.get("role")
    labels = [[attrs[label]] for label in ("itemprop", "aria-label") if label in attrs]
    words = {word.lower() for name in names for word in name}
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    return (
        " ".join([tag, *sorted(words)]),
        tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES,
        any(map(_is_boilerplate_name, names + labels)),
        tag == "header" or "header" in words,
        tag in ("article", "main")
        or role == "main"
        or attrs.get("itemprop") == "articleBody",
        bool(hidden),
    )


class _ParsedPage:
    """A page's text ``blocks`` in document order and its ``paths``, with parents before children."""

    def __init__(self, page: str, max_link_share: float):
        self.paths = [_Path()]
        self.blocks = []
        self._max_link_share = max_link_share
        # Stack of open elements, and the stack depths at which each tag is open.
        self._open = [_Element("", self._extended(self.paths[0], "", None, ""))]
        self._depths = defaultdict(list)
        self._pieces = []
        self._link_length = 0
        self._unsuspected = False
        after_break = False
        for text, name, attr_text, _ in tokens(page):
            if text and not (element := self._open[-1]).hidden:
                self._pieces.append(text)
                self._link_length += len(text.strip()) * element.in_link
                self._unsuspected |= not (element.suspect or text.isspace())
            if name.lstrip("/") in BLOCK_TAGS:
                self._end_block()
            if name in ("br", "/br"):
                if after_break and not text.strip():
                    self._end_block()
                self._pieces.append(" ")
            elif name.startswith("/"):
                self._close(name[1:])
            elif (
                name
                and name[0] != "!"
                and name not in VOID_TAGS
                and not _SELF_CLOSING.search(attr_text[-2:])
            ):
                self._start(name, attr_text)
            after_break = name == "br"
        self._end_block()

    def _start(self, tag: str, attr_text: str) -> None:
        if tag in BLOCK_TAGS:
            self._close("p")
            self._close("head")
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            nearest_depth = max(
                (
                    self._depths[name][-1]
                    for name in tags_to_close | scope_tags
                    if self._depths[name]
                ),
                default=0,
            )
            if self._open[nearest_depth].tag in tags_to_close:
                self._close(self._open[nearest_depth].tag)
        if tag == "a":
            self._close("a")
        _, path, parent_hidden, in_link, suspect = self._open[-1]
        *segment, hidden = _classify_element(tag, attr_text)
        if tag in BLOCK_TAGS:
            # Containers with no class or id can only be distinguished by position.
            position = (
                len(path.children) if segment[0] in ("article", "div", "td") else None
            )
            path = self._extended(path, tag, position, *segment)
            path.elements += 1
        else:
            is_code = self._depths["pre"] or self._depths["code"]
            hidden = hidden or segment[1]
            suspect = suspect or segment[2] and not is_code
        self._depths[tag].append(len(self._open))
        in_link = in_link or tag == "a" and "href" in attr_text.lower()
        self._open.append(
            _Element(tag, path, parent_hidden or hidden, in_link, suspect)
        )

    def _extended(
        self, path: _Path, tag: str, position: int | None, name: str, *flags: bool
    ) -> _Path:
        if (key := (name, position, *flags)) not in path.children:
            path.children[key] = _Path(path, tag, name != tag, *flags)
            self.paths.append(path.children[key])
        return path.children[key]

    def _close(self, tag: str) -> None:
        while self._depths[tag]:
            name = self._open[-1].tag
            if name in BLOCK_TAGS:
                if tag not in BLOCK_TAGS:
                    return
                self._end_block()
            self._open.pop()
            self._depths[name].pop()
            if name == tag:
                return

    def _end_block(self) -> None:
        if self._pieces and (text := normalize_text("".join(self._pieces))):
            path = self._open[-1].path
            if self.blocks and _is_comments_heading(path, text, self.blocks[-1][0]):
                self._hide_rest_of(path.parent)
                path = self._extended(path, path.tag, None, "comments", True)
            elif not self._unsuspected:
                path = self._extended(path, "span", None, "span", False, True)
            elif (
                self._link_length > self._max_link_share * len(text)
                and path.tag != "p"
                and path.tag not in _HEADING_TAGS
            ):
                path = self._extended(path, "a", None, "a")
            self.blocks.append((path, text))
            path.blocks += 1
            path.length += len(text)
            path.link_length += self._link_length
            path.punctuation += len(_PUNCTUATION.findall(text))
            path.sentences += text.endswith(_SENTENCE_ENDS)
        self._pieces, self._link_length, self._unsuspected = [], 0, False

    def _hide_rest_of(self, container: _Path) -> None:
        for depth in reversed(range(len(self._open))):
            element = self._open[depth] = self._open[depth]._replace(hidden=True)
            if element.path is container and element.tag == container.tag:
                return


def _is_comments_heading(path: _Path, text: str, previous: _Path) -> bool:
    """Return whether a block is a comments heading, such as "3 comments", not directly below another heading.

    A bare "Comments" could be a content section, so it counts only at the start of its container.
    """
    if (
        path.tag not in _HEADING_TAGS
        or path.tag == "h1"
        or previous.tag in _HEADING_TAGS
    ):
        return False
    return (
        bool(_COMMENTS_HEADING.fullmatch(text.lower()))
        or text == "Comments"
        and len(path.parent.children) == 1
    )


def _find_paths_containing_tags(
    paths: list[_Path], tags: Collection[str]
) -> set[_Path]:
    """Return the paths that end in one of ``tags``, along with their ancestors."""
    matches = set()
    for path in reversed(paths[1:]):
        if path.tag in tags or path in matches:
            matches |= {path, path.parent}
    return matches


def _compute_subtree_text_lengths(
    paths: list[_Path], is_wrapper: Callable[[_Path, int], bool]
) -> Counter:
    """Return the text length of each path's subtree, excluding headings, links and non-wrapper boilerplate."""
    text_lengths = Counter()
    for path in reversed(paths[1:]):
        text_lengths[path] += (path.length - path.link_length) * (
            path.tag not in _HEADING_TAGS
        )
        if not (path.furniture or path.suspect) or is_wrapper(path, text_lengths[path]):
            text_lengths[path.parent] += text_lengths[path]
    return text_lengths


def _find_article_wrappers(
    paths: list[_Path],
    content_lengths: Counter,
    with_title: set[_Path],
    with_heading: set[_Path],
) -> set[_Path]:
    """Find forms and misleadingly named elements (e.g. class "layout-sidebar") that wrap the article.

    A wrapper contains the title and more text than the page has outside boilerplate. If the page has no
    such text, any heading counts as the title, provided the element also has a boilerplate child.
    """
    page_content_length = content_lengths[paths[0]]

    def is_wrapper(path: _Path, text_length: int) -> bool:
        boilerplate_flags = (
            child.furniture or child.suspect for child in path.children.values()
        )
        wraps_page = (
            not page_content_length and path in with_heading and any(boilerplate_flags)
        )
        return (
            path.tag in _WRAPPER_TAGS
            and text_length > page_content_length
            and (path in with_title or wraps_page)
        )

    return {
        path
        for path, text_length in _compute_subtree_text_lengths(
            paths, is_wrapper
        ).items()
        if is_wrapper(path, text_length)
    }


def _find_secondary_articles(
    paths: list[_Path],
    text_lengths: Counter,
    with_title: set[_Path],
    with_heading: set[_Path],
) -> set[_Path]:
    """Find ``article`` elements that are comments or teasers.

    These either have sibling articles and lack the page's title, or lack a heading on a page that has
    one and contain less text than the rest of the page.
    """
    articles = [path for path in paths if path.tag == "article"]
    sibling_counts = Counter(
        path.parent for path in articles for _ in range(path.elements)
    )
    repeated = {
        path
        for path in articles
        if sibling_counts[path.parent] > 1 and with_title and path not in with_title
    }
    return repeated | {
        path
        for path in articles
        if with_heading
        and path not in with_heading
        and 2 * text_lengths[path] < text_lengths[paths[0]]
    }


class _PathContext(NamedTuple):
    """Flags a path inherits from its enclosing elements. ``suspect`` is the innermost with a boilerplate-like name."""

    furniture: bool = False
    header: bool = False
    article: bool = False
    suspect: _Path | None = None


def _iter_candidate_paths(
    paths: list[_Path], rules: PathRules
) -> Iterator[tuple[_Path, _PathContext]]:
    """Yield each path that has text and is not explicit boilerplate, along with its context.

    A secondary article nested in another article is boilerplate. Headers other than the site header
    contribute their headings and any lead text that is a sentence or is as long as one.
    """
    with_title = _find_paths_containing_tags(paths, ("h1", "main"))
    with_heading = _find_paths_containing_tags(paths, _HEADING_TAGS)
    text_lengths = _compute_subtree_text_lengths(paths, lambda *_: False)
    wrappers = _find_article_wrappers(paths, text_lengths, with_title, with_heading)
    secondary = _find_secondary_articles(paths, text_lengths, with_title, with_heading)
    has_article = any(
        path.article
        and (path in with_title or 2 * text_lengths[path] > text_lengths[paths[0]])
        for path in paths
    )
    contexts = {paths[0]: _PathContext()}
    for path in paths[1:]:
        boilerplate, header, article, suspect = contexts[path.parent]
        if path not in wrappers:
            is_site_level = not article and (
                has_article or path.parent.tag in _ROOT_TAGS
            )
            boilerplate = boilerplate or path.furniture or path.header and is_site_level
            header = header or path.header
            suspect = path if path.suspect else suspect
        if path in secondary:
            boilerplate = boilerplate or any(
                ancestor.tag == "article"
                for ancestor in islice(path.parent.upwards(), _RECORD_DEPTH)
            )
        contexts[path] = _PathContext(
            boilerplate,
            header,
            article or path.article and path not in secondary,
            suspect,
        )
        is_menu = path.link_length > rules.max_link_share * path.length
        is_label = (
            header
            and not path.sentences
            and path.length < rules.title_reach * path.blocks
        )
        if (
            path.blocks
            and not boilerplate
            and (path.tag in _HEADING_TAGS or not is_label and not is_menu)
        ):
            yield path, contexts[path]


def _fused(path: _Path) -> float:
    """Score a path as its non-link text length times the square root of its punctuation count per block.

    For repeated containers, such as one per comment or teaser, the score is divided by the repeat count.
    """
    containers = islice(path.parent.upwards(), _RECORD_DEPTH)
    n_records = max(
        (
            ancestor.elements
            for ancestor in containers
            if ancestor.named or ancestor.tag == "li"
        ),
        default=1,
    )
    return (
        max(path.length - path.link_length, 1)
        * math.sqrt((path.punctuation + 1) / path.blocks)
        / n_records
    )


def _find_title(blocks: list[tuple[_Path, str]]) -> _Path | None:
    """Return the path of the first ``h1`` that is not the site name.

    An ``h1`` is treated as the site name if the next block has a different parent and is either
    another ``h1`` or, when the first is entirely a link, any heading.
    """
    for (path, _), (next_path, _) in pairwise([*blocks, blocks[-1]]):
        is_superseded = (
            next_path.tag == "h1"
            or next_path.tag in _HEADING_TAGS
            and path.link_length == path.length
        )
        if path.tag == "h1" and not (
            is_superseded and next_path.parent is not path.parent
        ):
            return path
    return None


def _compute_title_proximity(
    blocks: list[tuple[_Path, str]],
    title: _Path | None,
    suspects: set[_Path],
    rules: PathRules,
) -> dict[_Path, float]:
    """Weight each path by the distance from the title to its first block below it, or uniformly if there is no title."""
    weights, distance = {}, 0
    for path, text in dropwhile(lambda block: block[0] is not title, blocks):
        is_beside_title = (
            title.parent in (path, path.parent) and path.tag not in _HEADING_TAGS
        )
        weights.setdefault(
            path,
            (rules.beside_title if is_beside_title else 1)
            / (1 + distance / rules.title_reach),
        )
        distance += len(text) * (path.tag not in _HEADING_TAGS and path not in suspects)
    return {path: rules.above_title for path, _ in blocks} | weights


def _find_continuation_paths(best_path: _Path, title: _Path | None) -> list[_Path]:
    """Find paths with the same tag sequence as ``best_path`` under its lowest common ancestor with the title.

    These are the remaining parts of an interrupted article. Without a title, only a single-block path
    has continuations, which covers pages where each paragraph has its own wrapper.
    """
    ancestors = list(best_path.upwards())
    candidate_roots = (
        set(title.upwards())
        if title
        else set(ancestors[2:] if best_path.blocks == 1 else [])
    )
    levels = next(
        (level for level, path in enumerate(ancestors) if path in candidate_roots), 0
    )
    matches = [ancestors[levels]] if ancestors[levels].tag not in _ROOT_TAGS else []
    for segment in reversed(ancestors[:levels]):
        matches = [
            child
            for parent in matches
            for child in parent.children.values()
            if child.tag == segment.tag
        ]
    return matches


def _propagate_scores_up(
    paths: list[_Path], scores: dict[_Path, float], rules: PathRules
) -> tuple[dict, dict]:
    """Return the best score propagated up to each path, for text and for headings, which reach one level further.

    Scores decay with each level. There is no decay from a paragraph to its parent, so sibling lists
    and quotations get its full score, and none on the way up to an enclosing ``article``.
    """
    text_scores = Counter()
    heading_scores = Counter()
    in_article = {None: False}
    for path in paths:
        in_article[path] = in_article[path.parent] or path.tag == "article"
    unnamed_divs = {path for path in scores if path.tag == "div" and not path.named}
    sibling_counts = Counter(path.parent for path in unnamed_divs)
    for path, score in scores.items():
        is_paragraph = (
            path.tag in _PARAGRAPH_TAGS
            or path.elements > 1
            or path in unnamed_divs
            and sibling_counts[path.parent] > 1
        )
        ancestor = path
        levels = -1 if is_paragraph else 0
        weight = 1.0
        while ancestor and weight >= rules.threshold and text_scores[ancestor] < score:
            heading_scores[ancestor] = max(heading_scores[ancestor], score * weight)
            weight = math.exp(-0.5 * (max(levels, 0) / rules.spread) ** 2)
            text_scores[ancestor] = max(text_scores[ancestor], score * weight)
            levels += levels < 0 or not in_article[ancestor.parent]
            ancestor = ancestor.parent
    return text_scores, heading_scores


def _smooth_scores(
    paths: list[_Path],
    scores: dict[_Path, float],
    title: _Path | None,
    rules: PathRules,
) -> dict:
    """Assign each path the best score propagated to it or to any of its ancestors.

    Named containers directly under the body are separate page regions and do not inherit its score.
    """
    text_scores, heading_scores = _propagate_scores_up(paths, scores, rules)
    for path in paths[1:]:
        if not (
            path.parent.tag in _ROOT_TAGS
            and path.named
            and path.tag not in _PARAGRAPH_TAGS
        ):
            text_scores[path] = max(text_scores[path], text_scores[path.parent])
    smoothed = {
        path: max(
            text_scores[path], heading_scores[path.parent] * (path.tag in _HEADING_TAGS)
        )
        for path in scores
    }
    if title:
        smoothed[title] = max(
            smoothed[title], *(heading_scores[ancestor] for ancestor in title.upwards())
        )
    return smoothed


def _weight_markup_hints(
    ratios: dict[_Path, float],
    contexts: dict[_Path, _PathContext],
    title: _Path | None,
    rules: PathRules,
) -> tuple[_Path, dict[_Path, float]]:
    """Return the best path and per-path weights for the markup hints that its ratios do not override.

    An ``article`` without the page's title may be a teaser, so it is treated as a weaker hint.
    """

    def compute_weights(
        outside_article: float, exempt: Collection[_Path | None]
    ) -> dict[_Path, float]:
        return {
            path: (1.0 if article else outside_article)
            * (1.0 if suspect in exempt else rules.furniture_name)
            for path, (_, _, article, suspect) in contexts.items()
        }

    outside_weight = (
        rules.threshold
        if not title
        else rules.outside_article if contexts[title].article else 1.0
    )
    initial_weights = compute_weights(outside_weight, [None])
    best_path = max(ratios, key=lambda path: ratios[path] * initial_weights[path])
    return best_path, compute_weights(
        rules.outside_article if contexts[best_path].article else 1.0,
        {None, *best_path.upwards()},
    )


def main_text(page: str, rules: PathRules = PathRules()) -> str:
    """Return the text blocks on the content paths, in document order and separated by blank lines."""
    parsed = _ParsedPage(page, rules.max_link_share)
    contexts = dict(_iter_candidate_paths(parsed.paths, rules))
    blocks = [(path, text) for path, text in parsed.blocks if path in contexts]
    suspects = {path for path, context in contexts.items() if context.suspect}
    if len(suspects) == len(contexts):
        return ""
    title = _find_title([block for block in blocks if block[0] not in suspects])
    proximity = _compute_title_proximity(blocks, title, suspects, rules)
    ratios = {path: _fused(path) * proximity[path] for path in contexts}
    best_path, prior = _weight_markup_hints(ratios, contexts, title, rules)
    fused = {path: ratio * prior[path] for path, ratio in ratios.items()}
    fused |= {
        continuation: fused[best_path]
        for continuation in _find_continuation_paths(best_path, title)
        if continuation in fused
    }
    smoothed = _smooth_scores(parsed.paths, fused, title, rules)
    scores = {
        path: score * (1.0 if path is title else prior[path])
        for path, score in smoothed.items()
    }
    cutoff = rules.threshold * max(scores.values())
    return "\n\n".join(text for path, text in blocks if scores[path] >= cutoff)


def extract_main_text(pages: DataFrame, rules: PathRules = PathRules()) -> DataFrame:
    """Add a ``text`` column with the main text of ``html``, or an empty string if it is null or has no content.

    Character references are decoded and whitespace within a block is collapsed. If paths tie for the
    best score, the first is used as the best path and all are kept as content. Runtime is linear in page
    length. Pages are processed independently, so there is no shuffle and duplicate rows get identical text.
    """
    return pages.withColumn(
        "text",
        map_texts(
            make_batch_function(lambda page: main_text(page, rules)), "html", "string"
        ),
    )
