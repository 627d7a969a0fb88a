"""Extract the main text of web pages using tag-path ratios.

Article paragraphs share a few tag paths with high text and punctuation counts, both in total and
per node (Wu et al., "Web news extraction via path ratios", 2013). These four features are fused
into one score per path. Smoothing then propagates paragraph scores to nearby headings, lists and
quotations, and a threshold selects the blocks to keep. Statistics are computed per page, so there
is no shuffle and a large site cannot become a hot key.
"""

import math
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.html_blocks import Block, Element, parse_page
from martwright.llm.tasks import map_texts

_PUNCTUATION = ".,;:!?。，、；：！？،؟।"

# Tags, and tokens in class names, ids and roles, that mark an element as boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar"
    " navigation newsletter notice popup promo related replies reply share sidebar social sponsor"
    " sponsored subscribe widget".split()
)
_ARTICLE_TAGS = {"article", "main"}

# Tags that structure prose and are never treated as containers.
_PROSE_TAGS = set("blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split())

# Score multiplier inside an element that is marked as the article or contains the headline.
_ARTICLE_WEIGHT = 6

# Fraction of an element's score that propagates to its parent during smoothing.
_DECAY = 0.2


def extract_main_text(
    pages: DataFrame, threshold: float = 0.5, html_column: str = "html"
) -> DataFrame:
    """Add the main ``text`` and its length ``n_chars``, replacing any columns with those names.

    The text has one line per block scoring at least ``threshold``, in document order, with
    character references decoded and whitespace collapsed. A line break element ends a block.
    Null pages and pages without prose yield an empty string. Duplicate rows are preserved.
    """
    selected = F.filter(
        score_blocks(F.col(html_column)), lambda block: block.score >= threshold
    )
    with_text = pages.withColumn("text", F.array_join(selected["text"], "\n"))
    return with_text.withColumn("n_chars", F.length("text").cast("bigint"))


def score_blocks(html: Column) -> Column:
    """Return each visible block's ``tag``, ``text`` and ``score``, normalized so the best is 1."""
    block_type = pa.struct(
        {"tag": pa.string(), "text": pa.string(), "score": pa.float64()}
    )

    def score_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_score_page(page) for page in pages.to_pylist()], pa.list_(block_type)
        )

    return map_texts(
        html, score_pages, "array<struct<tag: string, text: string, score: double>>"
    )


def _score_page(html: str) -> list[tuple[str, str, float]]:
    elements, blocks = parse_page(html)
    containers, weights = _find_containers(elements, blocks), _markup_weights(
        elements, blocks
    )
    weights |= dict.fromkeys(_find_link_lists(blocks, containers), 0)
    path_scores = _fused_ratios([block for block in blocks if weights[block.element]])
    scores = [
        path_scores.get(block.element.path, 0) * weights[block.element]
        for block in blocks
    ]
    smoothed = _smooth_scores(containers, blocks, scores)
    best = max(smoothed, default=0) or 1
    return [
        (block.element.tag, block.text, score / best)
        for block, score in zip(blocks, smoothed)
    ]


def _fused_ratios(blocks: list[Block]) -> dict[int, float]:
    """Score each path by the geometric mean of its total and per-node text and punctuation counts.

    Link text is excluded from the character count.
    """
    counts_by_path = defaultdict(list)
    for block in blocks:
        chars = len(block.text) - block.link_chars
        punct = sum(map(block.text.count, _PUNCTUATION))
        counts_by_path[block.element.path].append((1, chars, punct))
    path_scores = {}
    for path, counts in counts_by_path.items():
        nodes, chars, punct = map(sum, zip(*counts))
        features = chars, chars / nodes, 1 + punct, 1 + punct / nodes
        path_scores[path] = math.prod(features) ** (1 / len(features))
    return path_scores


def _markup_weights(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, float]:
    """Weight each element by its markup: 0 inside boilerplate, boosted inside the article.

    A nested article is treated as a comment. Ancestors of the headline or main element are not
    treated as boilerplate, regardless of their tags or names.
    """
    boilerplate = set()
    in_boilerplate = set()
    in_article = set()
    for element in elements[1:]:
        is_comment = element.tag == "article" and element.parent in in_article
        if (
            is_comment
            or element.tag in _BOILERPLATE_TAGS
            or element.names & _BOILERPLATE_NAMES
        ):
            boilerplate.add(element)
        if element.tag == "article" or element.parent in in_article:
            in_article.add(element)
        if (
            element.tag in _BOILERPLATE_TAGS - {"form"}
            or element.parent in in_boilerplate
        ):
            in_boilerplate.add(element)
    titles = [block.element for block in blocks if block.element.tag == "h1"]
    paragraph_parents = {
        block.element.parent for block in blocks if block.element.tag == "p"
    }
    paragraph_parents -= boilerplate | in_boilerplate
    headlines = [title for title in titles if title in in_article]
    headlines += [title for title in titles if title.parent in paragraph_parents]
    ancestor = next(iter(headlines + [e for e in elements if e.tag == "main"]), None)
    while ancestor:
        boilerplate.discard(ancestor)
        ancestor = ancestor.parent

    weights = {elements[0]: 1}
    for element in elements[1:]:
        is_article = element.tag in _ARTICLE_TAGS or (
            headlines and element is headlines[0].parent
        )
        factor = 0 if element in boilerplate else _ARTICLE_WEIGHT if is_article else 1
        weights[element] = min(weights[element.parent] * factor, _ARTICLE_WEIGHT**2)
    return weights


def _find_link_lists(
    blocks: list[Block], containers: dict[Element, Element]
) -> list[Element]:
    """Return elements whose path has a link density above 2/3 within their container."""
    link_excess = Counter()
    for block in blocks:
        element = block.element
        link_excess[
            containers[element], element.path
        ] += 3 * block.link_chars - 2 * len(block.text)
    return [
        b.element
        for b in blocks
        if link_excess[containers[b.element], b.element.path] > 0
    ]


def _smooth_scores(
    containers: dict[Element, Element], blocks: list[Block], scores: list[float]
) -> list[float]:
    """Replace each nonzero block score with the highest score among its enclosing containers.

    A container takes the score of its best path, scaled down if another container has more of that
    path's text, and propagates a fraction of it to its parent.
    """
    elements = list(containers)
    chars = Counter()
    max_chars = Counter()
    for block, score in zip(blocks, scores):
        chars[containers[block.element], block.element.path] += len(block.text) * bool(
            score
        )
    for (_, path), count in chars.items():
        max_chars[path] = max(max_chars[path], count, 1)

    smoothed = dict.fromkeys(elements, 0.0)
    for block, score in zip(blocks, scores):
        container = containers[block.element]
        path = block.element.path
        smoothed[container] = max(
            smoothed[container], score * chars[container, path] / max_chars[path]
        )
    for element in reversed(elements[1:]):
        decay = 1 if element.parent.tag == "article" else _DECAY
        smoothed[element.parent] = max(
            smoothed[element.parent], decay * smoothed[element]
        )
    for element in elements[1:]:
        smoothed[element] = max(smoothed[element], smoothed[element.parent])
    return [
        smoothed[block.element] * bool(score) for block, score in zip(blocks, scores)
    ]


def _find_containers(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, Element]:
    """Map each element to its nearest container, either itself or an ancestor.

    Prose tags and single-block wrappers repeated under the same parent are not containers.
    """
    n_blocks = Counter(block.element for block in blocks)
    for element in reversed(elements[1:]):
        n_blocks[element.parent] += n_blocks[element]
    n_siblings = Counter(
        (element.parent, element.path) for element in elements if n_blocks[element] == 1
    )
    containers = {}
    for element in elements:
        is_wrapper = (
            n_blocks[element] == 1 and n_siblings[element.parent, element.path] > 1
        )
        inherits_container = is_wrapper or element.tag in _PROSE_TAGS
        containers[element] = (
            containers[element.parent] if inherits_container else element
        )
    return containers
