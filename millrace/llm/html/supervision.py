"""Generate training data for the node classifier by weak supervision, with no manual labelling.

Labels are derived from semantic markup: main text is inside an `<article>` and outside any element
marked as boilerplate, such as a menu or advert. Augmentation then renames or strips that markup so
the classifier generalizes to pages without it. Synthetic layouts cover types of boilerplate that
may be missing from the corpus's pages with semantic markup.
"""

from copy import deepcopy
from random import Random

import numpy as np

from millrace.llm.html.dom import DomTree
from millrace.llm.html.features import CONTENT_WORDS, ROLE_WORDS, NodeArrays

SEMANTIC_TAGS = frozenset("article aside footer header main nav section".split())


def derive_weak_labels(nodes: NodeArrays) -> np.ndarray:
    """Label whether each node is or contains main text, using only semantic markup."""
    boilerplate = nodes.has_role & (nodes.below(nodes.is_h1) == 0)
    content = (
        nodes.is_text
        & (nodes.above(nodes.is_article) > 0)
        & (nodes.above(boilerplate) == 0)
    )
    return nodes.below(content) > 0


def augment_markup(tree: DomTree, rng: Random) -> DomTree:
    """Return a copy of `tree` with tags and names randomized to mimic other markup conventions."""
    nodes, tree = NodeArrays([tree]), deepcopy(tree)
    keep_tag_prob, keep_name_prob = rng.choice(
        [(1, 1), (0.5, 1), (0, 1), (0, 0.6), (0, 0)]
    )
    keep_article = rng.random() < keep_tag_prob
    keep_paragraphs = rng.random() < 0.85
    in_article = nodes.above(nodes.is_article)
    contains_article = nodes.below(nodes.is_article)
    for node in np.flatnonzero(~nodes.is_text)[1:]:
        roles = zip((CONTENT_WORDS, *ROLE_WORDS.values()), nodes.marks[4:, node])
        synonyms = [words for words, is_match in roles if is_match]
        if nodes.is_article[node] and keep_article:
            continue
        if tree.tags[node] == "p" and not keep_paragraphs:
            tree.tags[node] = "div"
        elif tree.tags[node] in SEMANTIC_TAGS:
            if not nodes.is_article[node] and rng.random() < keep_tag_prob:
                continue
            tree.tags[node] = "div"
        if synonyms:
            # Assume that sites using <article> also mark the boilerplate inside it.
            keep_name = (
                rng.random() < keep_name_prob or keep_article and in_article[node]
            )
            tree.names[node] = rng.choice(synonyms[-1].split()) if keep_name else ""
        elif contains_article[node] and rng.random() < 0.3:
            tree.names[node] = "has-" + rng.choice(list(ROLE_WORDS))
    return tree


class SyntheticLayouts:
    """A generator of random pages with common layouts, semantic markup and placeholder text."""

    def __init__(self, rng: Random):
        self._random = rng

    def page(self) -> str:
        """Generate the HTML for a random page."""
        logo_tag = self._random.choice(["h1", "div", "div"])
        header = f"<header><{logo_tag}>{self._linked(self._words(1, 4))}</{logo_tag}>"
        header += f"{self._some(self._paragraphs(1, 12), self._menu())}</header>"
        footer = f"<footer>{self._some(self._menu(), self._words(3, 25), self._paragraphs(2, 30))}"
        main_column = (
            self._some(self._menu(), self._aside(), chance=0.15) + self._article()
        )
        main_column += self._some(
            self._comments(), self._aside(), self._form(), chance=0.35
        )
        main_column += self._some(self._teasers(), chance=0.2)
        if self._random.random() < 0.4:
            main_column = f"<main>{main_column}</main>"
        columns = [self._nested(main_column), self._some(self._sidebar())]
        self._random.shuffle(columns)
        top = self._some(
            self._aside(), header, self._menu(), self._aside(), chance=0.55
        )
        bottom = self._some(f"{footer}</footer>", chance=0.9)
        bottom += self._some(self._aside(), chance=0.2)
        return self._nested(top + self._nested("".join(columns)) + bottom)

    def _article(self) -> str:
        blocks = [self._paragraphs(3, 150)]
        for _ in range(self._random.choice([0, 0, 1, 2, 4])):
            table_rows = (
                f"<tr><td>{self._words(1, 4)}<td>{self._words(1, 8)}" * self._count(4)
            )
            extras = [
                f"<h2>{self._words(1, 9)}</h2>",
                f"<ul>{''.join(f'<li>{self._words(1, 20)}' for _ in range(self._count(5)))}</ul>",
                f"<blockquote>{self._paragraphs(1, 50)}</blockquote>",
                f"<pre>{self._words(2, 40)}</pre>",
                f"<table>{table_rows}</table>",
                f"<figure><figcaption>{self._words(2, 15)}</figcaption></figure>",
                f"<div>{self._words(5, 90)}.</div>",
                f"<p><a>{self._words(1, 9)}</a></p>",
                self._words(1, 90),
                self._links(6),
                self._aside(),
                self._aside(),
            ]
            blocks.append(
                self._nested(
                    self._random.choice(extras) + self._paragraphs(3, 150), 0.2
                )
            )
        headline = self._random.choice(["<h1>{}</h1>"] * 6 + ["<h2>{}</h2>", ""])
        headline = headline.format(self._words(1, 12))
        if headline.startswith("<h1") and self._random.random() < 0.2:
            headline = f"<header>{headline}</header>"
        footer = f"<footer>{self._linked(self._words(2, 12))}</footer>"
        suffix = self._some(
            self._aside(), footer, self._comments(), self._form(), chance=0.12
        )
        if self._random.random() < 0.3:
            blocks[0], headline = headline + blocks[0], ""
            blocks = [f"<section>{block}</section>" for block in blocks]
        return f"<article>{headline}{self._nested(''.join(blocks))}{suffix}</article>"

    def _aside(self) -> str:
        role = self._random.choice(["advert", "notice", "share", "related"])
        texts = (
            self._linked(self._words(1, 30)),
            f"{self._words(2, 30)}.",
            self._paragraphs(2, 45),
        )
        content = (
            self._random.choice(texts)
            if role in ("advert", "notice")
            else self._links(9)
        )
        return f"<div class={role}>{content}</div>"

    def _sidebar(self) -> str:
        parts = self._links(9), self._paragraphs(2, 70), self._teasers(), self._form()
        widgets = (
            self._nested(f"<h3>{self._words(1, 3)}</h3>{part}") for part in parts
        )
        return f"<aside>{self._some(*widgets)}</aside>"

    def _teasers(self) -> str:
        teaser = f"<article><h3><a>{self._words(3, 9)}</a></h3>{self._paragraphs(1, 30)}</article>"
        return f"<div class=related>{teaser * self._count(3)}</div>"

    def _comments(self) -> str:
        tag = self._random.choice(["div", "li", "article"])
        author = self._some(f"<div>{self._linked(self._words(1, 5))}</div>", chance=0.7)
        comments = (
            f"<{tag} class=comment>{author}{self._paragraphs(2, 90)}</{tag}>"
            for _ in range(self._count(self._random.choice([3, 6, 20])))
        )
        title = self._some(f"<h2>{self._words(1, 3)}</h2>", chance=0.7)
        return (
            f"<section id=comments>{title}{self._nested(''.join(comments))}</section>"
        )

    def _form(self) -> str:
        intro = self._some(self._paragraphs(1, 25))
        return f"<form>{intro}{self._nested(self._words(1, 5))}</form>"

    def _menu(self) -> str:
        return f"<nav>{self._links(2)}</nav>"

    def _links(self, max_words: int) -> str:
        links = [f"<a>{self._words(1, max_words)}</a>" for _ in range(self._count(7))]
        return self._random.choice(
            [" | ".join(links), f"<ul><li>{'<li>'.join(links)}</ul>"]
        )

    def _paragraphs(self, max_paragraphs: int, max_words: int) -> str:
        return "".join(
            f"<p>{self._words(1, self._random.choice([max_words // 8, max_words, max_words]))}"
            f"{self._some(f' <a>{self._words(1, 4)}</a>', chance=0.15)}"
            f"{self._some('.', chance=0.85)}</p>"
            for _ in range(self._count(max_paragraphs))
        )

    def _nested(self, html: str, chance: float = 0.4) -> str:
        while self._random.random() < chance:
            html = f"<div>{html}</div>"
        return html

    def _linked(self, text: str) -> str:
        return self._random.choice([text, f"<a>{text}</a>"])

    def _some(self, *parts: str, chance: float = 0.5) -> str:
        return "".join(part for part in parts if self._random.random() < chance)

    def _words(self, min_words: int, max_words: int) -> str:
        return " lorem" * self._random.randint(min_words, max_words)

    def _count(self, max_count: int) -> int:
        return self._random.randint(1, max_count)
