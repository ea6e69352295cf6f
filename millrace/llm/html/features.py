"""Compute features for each DOM node from its markup, subtree, ancestors and siblings."""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np

from millrace.llm.html.dom import HEADING_TAGS, TEXT_TAG, DomTree

# Tag names and class, id and role keywords that commonly identify each type of boilerplate.
ROLE_WORDS = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar",
    "header": "header masthead banner topbar logo",
    "footer": "footer foot contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side complementary widget related recommended trending popular",
    "notice": "notice cookie cookies consent gdpr alert dialog modal popup disclaimer paywall",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo",
    "form": "form search login signup subscribe newsletter share sharing social",
    "comments": "comment comments reply replies respond discussion feedback",
}
CONTENT_WORDS = "article main content post entry story text body prose"
TAG_GROUPS = (
    {"p"},
    {"h1"},
    HEADING_TAGS,
    {"ul", "ol", "li", "dl", "dt", "dd"},
    {"table", "tr", "td", "th", "caption"},
    {"pre", "blockquote", "figure", "figcaption"},
)

_WORD_RE = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_VOCABULARIES = [
    frozenset(words.split()) for words in (CONTENT_WORDS, *ROLE_WORDS.values())
]


class NodeArrays:
    """The nodes of several DOM trees as flat arrays, where each subtree is a contiguous range."""

    def __init__(self, trees: list[DomTree]):
        sizes = [len(tree.tags) for tree in trees]
        self.roots = np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.numbers = np.arange(len(self.roots))
        self.parents = np.array(_concat_field(trees, "parents")) + self.roots
        self.texts = _concat_field(trees, "texts")
        self.chars = np.array(list(map(len, self.texts)))
        self.link_chars = np.array(_concat_field(trees, "link_chars"))

        ends = (self.numbers + 1).tolist()
        parents = self.parents.tolist()
        for node in reversed(range(len(ends))):
            ends[parents[node]] = max(ends[parents[node]], ends[node])
        self.ends = np.array(ends)

        markup_ids: dict[tuple[str, str], int] = {}
        node_markups = zip(_concat_field(trees, "tags"), _concat_field(trees, "names"))
        codes = [
            markup_ids.setdefault(markup, len(markup_ids)) for markup in node_markups
        ]
        self.marks = np.array(
            [_indicator_features(*markup) for markup in markup_ids]
        ).T[:, codes]
        self.is_text, self.is_h1, self.is_article, self.is_main, self.named_content = (
            self.marks[:5]
        )
        self.has_role = self.marks[5 : 5 + len(ROLE_WORDS)].any(axis=0)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, flags: np.ndarray) -> np.ndarray:
        """Count the true `flags` over each node and its ancestors."""
        end_counts = np.bincount(self.ends[flags], minlength=len(flags) + 1)[:-1]
        return np.cumsum(flags - end_counts)

    def features(self) -> np.ndarray:
        """Return the feature matrix of shape (num_features, num_nodes)."""
        return np.array([row.astype(np.float32) for row in self._feature_rows()])

    def _feature_rows(self) -> Iterator[np.ndarray]:
        parents, roots = self.parents, self.roots
        element = np.where(self.is_text, parents, self.numbers)
        yield from (self.is_text, self.has_role[element], *self.marks[2:, element])

        chars = self.below(self.chars)
        runs = self.below(self.is_text)
        non_link = self.below(self.chars - self.link_chars)
        page_share = _safe_ratio(non_link, non_link[roots])
        link_density = _safe_ratio(chars - non_link, chars)
        sentences = self.below(
            np.array([text.endswith((".", "!", "?")) for text in self.texts])
        )
        h1_counts = self.below(self.is_h1)
        is_landmark = self.is_article | self.is_main
        yield from (
            chars,
            runs,
            _safe_ratio(chars, self.ends - self.numbers),
            _safe_ratio(sentences, runs),
        )
        yield from (self.below(is_landmark), self.below(self.named_content))

        # A role keyword on an article wrapper, such as "has-sidebar", does not imply boilerplate.
        is_boilerplate = (
            self.has_role & (h1_counts == 0) & (self.below(self.is_main) == 0)
        )
        in_boilerplate = self.above(is_boilerplate) > 0
        content_chars = self.below((self.chars - self.link_chars) * ~in_boilerplate)
        yield from (
            in_boilerplate,
            self.above(self.has_role),
            _safe_ratio(content_chars, chars),
        )
        for flags in (self.is_article, self.is_main, self.named_content):
            is_content = flags & ~in_boilerplate
            in_content = self.above(is_content) > 0
            has_content = self.below(is_content) > 0
            yield np.select(
                [in_content, has_content, has_content[roots]], [2, 1, -1], 0
            )
        is_article_candidate = (h1_counts > 0) & (content_chars > 200) & ~self.is_h1
        innermost_candidate = is_article_candidate & (
            self.below(is_article_candidate) == 1
        )
        yield self.above(innermost_candidate) - 0.5 * (
            self.below(innermost_candidate)[roots] > 0
        )
        cumulative_h1 = np.cumsum(self.is_h1)
        yield _safe_ratio(
            cumulative_h1[self.ends - 1] - cumulative_h1[roots], h1_counts[roots]
        )
        yield from (self.above(self.numbers != roots), h1_counts[roots])

        is_paragraph = self.marks[-len(TAG_GROUPS)]
        paragraph_share = _safe_ratio(
            np.bincount(parents, non_link * is_paragraph, len(parents)), chars
        )
        content_share = _safe_ratio(content_chars, content_chars[roots])
        for ancestor in (self.numbers, parents, parents[parents]):
            yield from (
                page_share[ancestor],
                link_density[ancestor],
                h1_counts[ancestor] > 0,
            )
            yield from (content_share[ancestor], paragraph_share[ancestor])

        next_sibling = np.where(self.ends < self.ends[parents], self.ends, self.numbers)
        prev_sibling = self.numbers.copy()
        has_next = next_sibling != self.numbers
        prev_sibling[next_sibling[has_next]] = self.numbers[has_next]
        yield from (np.bincount(parents)[parents], _safe_ratio(chars, chars[parents]))
        yield _safe_ratio(self.numbers - parents, self.ends[parents] - parents)
        for sibling in (prev_sibling, next_sibling):
            yield from (link_density[sibling], is_paragraph[sibling])


def _indicator_features(tag: str, names: str) -> list[bool]:
    words = {word.lower() for word in _WORD_RE.findall(f"{tag} {names}")}
    return [
        tag == TEXT_TAG,
        tag == "h1",
        tag == "article",
        tag == "main",
        *(not words.isdisjoint(vocabulary) for vocabulary in _VOCABULARIES),
        *(tag in group for group in TAG_GROUPS),
    ]


def _concat_field(trees: list[DomTree], field: str) -> list:
    return list(chain.from_iterable(getattr(tree, field) for tree in trees))


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
