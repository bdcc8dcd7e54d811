"""Extract the main article from a web page using tag-path ratios (Wu et al., 2013 and 2016).

An article's blocks share a few root-to-leaf tag paths, which have high text length and punctuation
counts per block. Both ratios are smoothed in two ways. In document order, headings and lists are
boosted by nearby paragraphs. In the DOM tree, paths outside the container of the highest-scoring
path, such as unlabelled comments and sidebars, are penalized. The ratios are then fused into one
score, and paths that reach a given fraction of the top score are classified as content.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from shoppulse.llm.arrays import iter_chunk_slices
from shoppulse.llm.documents import null_to_empty
from shoppulse.llm.html_blocks import TextBlock, TagPath, extract_text_blocks

THRESHOLD = 0.2

# Clause-ending punctuation in Latin, CJK, Arabic and Indic scripts.
_PUNCTUATION_PATTERN = re.compile("[.,;:!?。，、；：！？،؟।]")

# Elements that never contain the article, and labels that sites use for boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
_BOILERPLATE_LABEL_PATTERN = re.compile(
    r"""(?<![a-z])(?:ads?(?:box|slot|unit)?|alert|foot|nav(?:bar)?|side|toc)(?![a-z])
      | adsense|advert|banner|breadcrumb|comment(?!ary)|complementary|consent|contentinfo|cookie
      | copyright|disclaimer|footer|gdpr|masthead|menu|modal|navigation|newsletter|notice|pagination
      | popup|promo|related|repl(?:y|ies)|shar(?:e|ing)|sidebar|signup|social|sponsor|subscribe""",
    re.VERBOSE,
)
# Labels such as "has-sidebar" or "tag-social" describe an article wrapper, not boilerplate.
_DESCRIPTIVE_LABEL_PATTERN = re.compile(
    r"\S*\b(?:has|no|with|without|tag|category)[-_]\S*"
)

# Page layout elements, and elements that only structure body text.
_CONTAINER_TAGS = {"article", "div", "main", "section", "td"}
_TEXT_TAGS = {"blockquote", "dd", "dl", "figure", "li", "ol", "ul"}

_ARTICLE_WEIGHT = 4.0
_TITLE_WEIGHT = 4.0
_BOILERPLATE_WEIGHT = 0.02
_OUTSIDE_WEIGHT = 0.05
# The score of one unlabelled character. No path reaches it on an untitled, boilerplate-only page.
_MIN_SCORE = 1.0
_SMOOTHING_RADIUS = 3
_GAUSSIAN_KERNEL = [
    math.exp(-(distance**2) / 8) for distance in range(1, _SMOOTHING_RADIUS + 1)
]


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Extract the article from each row's ``html`` into ``text``, replacing any such column.

    Character references are decoded, whitespace is collapsed, and blocks are joined by a space in
    document order. A path is content if it scores at least ``threshold`` times the top score. The
    text is empty if the page is null, empty or has no article. Malformed or truncated markup is
    parsed best-effort. Rows are processed independently with no shuffle, so duplicates are allowed.
    """

    @arrow_udf("string")
    def extract_article_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch):
                texts = [
                    extract_article_text(html, threshold)
                    for html in batch[chunk_slice].to_pylist()
                ]
                yield pa.array(texts, pa.string())

    return pages.withColumn(
        "text", extract_article_udf(make_valid_utf8(null_to_empty("html")))
    )


def extract_article_text(html: str, threshold: float = THRESHOLD) -> str:
    """Extract the article text from a single HTML page."""
    blocks = extract_text_blocks(html)
    weights = _compute_path_weights(blocks)
    blocks = [block for block in blocks if weights[block.path]]
    if not blocks:
        return ""
    ratios = _compute_path_ratios(blocks, weights)
    path_runs = [path for path, _ in groupby(block.path for block in blocks)]
    core, title = _find_core_and_title(ratios, path_runs)
    if title is None and ratios[core].fused < _MIN_SCORE:
        return ""

    article_paths = _find_article_paths(core, title) | {title}
    scores = {
        path: smoothed.fused
        for path, smoothed in _smooth_ratios(ratios, path_runs, article_paths).items()
    }
    cutoff = threshold * max(scores.values())
    return " ".join(block.text for block in blocks if scores[block.path] >= cutoff)


@dataclass
class _Ratios:
    """A path's weighted ``length`` and ``punctuation`` per block, and its non-link text share."""

    blocks: int
    weight: float
    plain_share: float
    length: float
    punctuation: float

    @property
    def fused(self) -> float:
        return math.sqrt(self.length * self.punctuation)

    def scaled(self, factor: float) -> "_Ratios":
        return replace(
            self, length=factor * self.length, punctuation=factor * self.punctuation
        )

    def borrow(self, neighbour: "_Ratios", kernel_weight: float) -> None:
        """Raise the ratios towards a neighbour's, damped by link and boilerplate penalties."""
        factor = (
            kernel_weight
            * self.plain_share**2
            * min(self.weight / neighbour.weight, 1.0)
        )
        self.length = max(self.length, factor * neighbour.length)
        self.punctuation = max(self.punctuation, factor * neighbour.punctuation)


def _compute_path_weights(blocks: list[TextBlock]) -> dict[TagPath, float]:
    """Compute each path's weight from the tags and labels along it."""
    if not blocks:
        return {}
    *_, root = blocks[0].path.upwards()
    weights, article_paths = {root: 1.0}, set()
    for path in root.downwards()[1:]:
        labels = _DESCRIPTIVE_LABEL_PATTERN.sub("", path.labels)
        in_article = path.parent in article_paths
        if path.tag in _BOILERPLATE_TAGS or (path.tag == "header" and not in_article):
            factor = 0.0
        elif path.tag == "form" or _BOILERPLATE_LABEL_PATTERN.search(labels):
            factor = _BOILERPLATE_WEIGHT
        else:
            factor = (
                _ARTICLE_WEIGHT
                if path.tag in ("article", "main") and not in_article
                else 1.0
            )
        if in_article or path.tag in ("article", "main"):
            article_paths.add(path)
        weights[path] = factor * weights[path.parent]
    return weights


def _compute_path_ratios(
    blocks: list[TextBlock], weights: dict[TagPath, float]
) -> dict[TagPath, _Ratios]:
    blocks_by_path, ratios = defaultdict(list), {}
    for block in blocks:
        blocks_by_path[block.path].append(block)
    for path, path_blocks in blocks_by_path.items():
        text = "".join(block.text for block in path_blocks)
        n_blocks = len(path_blocks)
        link_chars = (
            0 if path.tag == "h1" else sum(block.link_chars for block in path_blocks)
        )
        plain_share = 1 - link_chars / len(text)
        n_punctuation = len(_PUNCTUATION_PATTERN.findall(text))
        raw = _Ratios(
            n_blocks,
            weights[path],
            plain_share,
            len(text) / n_blocks,
            1 + n_punctuation / n_blocks,
        )
        ratios[path] = raw.scaled(weights[path] * plain_share)
    return ratios


def _find_core_and_title(
    ratios: dict[TagPath, _Ratios], path_runs: list[TagPath]
) -> tuple[TagPath, TagPath | None]:
    """Return the highest-scoring (core) path and the title that closely precedes it, if any."""
    titles = {
        path: title
        for index, title in enumerate(path_runs)
        if title.tag == "h1"
        for path in path_runs[index : index + _SMOOTHING_RADIUS]
    }

    def score_path(path: TagPath) -> float:
        bonus = _TITLE_WEIGHT if path in titles else 1.0
        return bonus * ratios[path].fused * math.log2(1 + ratios[path].blocks)

    core = max(ratios, key=score_path)
    return core, titles.get(core)


def _find_article_paths(core: TagPath, title: TagPath | None) -> set[TagPath]:
    """Return the paths in the core's ``article``, or else in the container shared with its title."""
    ancestors = list(core.upwards())
    articles = (path for path in ancestors if path.tag == "article")
    title_ancestors = (
        set(islice(title.upwards(), 1, _SMOOTHING_RADIUS)) if title else set()
    )
    common_ancestors = (path for path in ancestors[:-1] if path in title_ancestors)
    fallbacks = (
        path
        for path in ancestors[core.tag not in _CONTAINER_TAGS :]
        if path.tag not in _TEXT_TAGS
    )
    container = next(chain(articles, common_ancestors, fallbacks), ancestors[-1])
    if container.parent:
        return set(container.downwards())
    # When the text is directly under the body, its sibling containers are boilerplate.
    content_children = (
        path for path in container.children.values() if path.tag not in _CONTAINER_TAGS
    )
    return {
        container,
        *chain.from_iterable(path.downwards() for path in content_children),
    }


def _smooth_ratios(
    ratios: dict[TagPath, _Ratios],
    path_runs: list[TagPath],
    article_paths: set[TagPath],
) -> dict[TagPath, _Ratios]:
    smoothed = {
        path: path_ratios.scaled(1.0 if path in article_paths else _OUTSIDE_WEIGHT)
        for path, path_ratios in ratios.items()
    }
    path_runs = [path for path in path_runs if path in article_paths]
    for distance, kernel_weight in enumerate(_GAUSSIAN_KERNEL, 1):
        for earlier, later in set(zip(path_runs, path_runs[distance:])):
            smoothed[earlier].borrow(ratios[later], kernel_weight)
            smoothed[later].borrow(ratios[earlier], kernel_weight)
    return smoothed
