"""Extract the main text of web pages using tag-path ratios.

The blocks of an article tend to share a few root-to-leaf tag paths with long, punctuated text, while boilerplate such
as menus and notices spreads short text over other paths. Text length and punctuation counts are aggregated per path,
converted to ratios and combined into one score. Scores are smoothed over neighbouring paths so that a short heading or
list inherits the score of the surrounding paragraphs. Paths that reach a threshold are selected as content.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from spendcast.llm.arrays import slice_batches
from spendcast.llm.html_blocks import HEADING_TAGS, TextBlock, TagPath, parse_blocks
from spendcast.llm.jobs import Columns, map_batches
from spendcast.llm.rows import text_or_empty

# Tags, and keywords in class names, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright disqus foot footer gdpr hidden masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share side sidebar signup social sponsor sponsored
    subscribe widget""".split()
)
# Modifier class names describe the layout or topic of the page, not the element they are set on.
_MODIFIER_NAME_PATTERN = re.compile(r"(?:^|-)(?:has|no|with|tag|category)-")
_WRAPPER_TAGS = frozenset("html body div section center form td header".split())
# Tags and keywords that indicate main content.
_ARTICLE_TAGS = frozenset(("article", "main"))
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}
_PUNCTUATION_PATTERN = re.compile(r"[.,;:!?。、，；：！？،؟।]")

# Score multipliers for paths: in an element named like boilerplate that may still wrap the content; next to the
# headline or in an element marked as content; and in an article or main element that contains the headline.
_SUSPECTED_BOILERPLATE_WEIGHT = 1e-12
_LIKELY_CONTENT_WEIGHT = 16
_DECLARED_CONTENT_WEIGHT = 1e6
# Fraction of a score retained when it propagates out of a wrapper and into one, respectively.
_WRAPPER_EXIT_DECAY = 0.1
_WRAPPER_ENTRY_DECAY = 0.6


def extract_main_text(pages: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` extracted from ``html`` and its length in code points, ``n_chars``.

    Blocks are joined with newlines. A null or empty page, or one with only menus, footers and scripts, yields an empty
    text. Pages of any length and depth are parsed in full, in linear time. Paths with tied scores are all kept. Rows
    are processed independently, without a shuffle: null ids, null URLs and duplicate rows pass through, and empty input
    gives an empty result. Other columns are ignored, regardless of their names.
    """

    def extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "html"):
            yield [
                batch["page_id"],
                batch["url"],
                [
                    extract_page_text(page, threshold)
                    for page in batch["html"].to_pylist()
                ],
            ]

    rows = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    return map_batches(
        rows, extract_partition, "page_id long, url string, text string"
    ).withColumn("n_chars", length("text").cast("long"))


def extract_page_text(page: str, threshold: float = 0.2) -> str:
    """Return the text of blocks whose smoothed path score is at least ``threshold`` times the page's highest score."""
    paths, blocks = parse_blocks(page)
    blocks_by_path: dict[TagPath, list[TextBlock]] = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    hints = _get_markup_hints(paths)
    scores = {
        path: _content_score(path_blocks) * hints[path].trust * hints[path].emphasis
        for path, path_blocks in blocks_by_path.items()
        if hints[path].trust
    }
    if not any(scores.values()):
        return ""
    smoothed = _smooth_scores(paths, scores, hints)
    min_score = threshold * max(scores.values())
    content_paths = {path for path in scores if smoothed[path] >= min_score}
    menu_paths = {
        path
        for path in content_paths
        if path.tag not in HEADING_TAGS and _is_link_heavy(blocks_by_path[path])
    }
    content_blocks = (
        block
        for block in blocks
        if block.path in content_paths
        and not (block.path in menu_paths and _is_link_heavy([block]))
    )
    return "\n".join(block.text for block in content_blocks)


class _MarkupHints(NamedTuple):
    """Score multipliers and context flags for a path, derived from the page's markup."""

    trust: float = 1
    emphasis: float = 1
    in_article: bool = False
    in_header: bool = False


def _content_score(blocks: list[TextBlock]) -> float:
    """Return non-link text length times punctuation count, each as the geometric mean of its total and per-block average."""
    text_length = sum(max(len(block.text) - block.link_length, 0) for block in blocks)
    punctuation_count = 1 + sum(
        len(_PUNCTUATION_PATTERN.findall(block.text)) for block in blocks
    )
    text_ratio = text_length / len(blocks)
    punctuation_ratio = punctuation_count / len(blocks)
    return math.sqrt(text_length * text_ratio) * math.sqrt(
        punctuation_count * punctuation_ratio
    )


def _is_link_heavy(blocks: list[TextBlock]) -> bool:
    return 2 * sum(block.link_length for block in blocks) > sum(
        len(block.text) for block in blocks
    )


def _get_markup_hints(paths: list[TagPath]) -> dict[TagPath, _MarkupHints]:
    """Derive scoring hints for each path from its tags and selector names.

    An element containing a title or an article is down-weighted, not excluded, by a name such as ``sidebar-layout``.
    """
    title_or_article_paths = set()
    headline_ancestors = set()
    for path in reversed(paths[1:]):
        if (
            path in title_or_article_paths
            or path.tag in _ARTICLE_TAGS
            or path.tag in ("h1", "h2")
        ):
            title_or_article_paths.update((path, path.parent))
        if (
            path.tag == "h1"
            or path in headline_ancestors
            and path.tag not in _ARTICLE_TAGS
        ):
            headline_ancestors.add(path.parent)

    hints = {paths[0]: _MarkupHints()}
    for path in paths[1:]:
        trust, emphasis, in_article, in_header = hints[path.parent]
        names = () if path.tag == "body" else path.names
        words = {
            word
            for name in names
            if not _MODIFIER_NAME_PATTERN.search(name)
            for word in name.split("-")
        }
        if path.tag in _BOILERPLATE_TAGS:
            trust = 0
        elif path.tag == "form" or words & _BOILERPLATE_WORDS:
            trust *= (
                _SUSPECTED_BOILERPLATE_WEIGHT if path in title_or_article_paths else 0
            )
        if (
            words & _CONTENT_WORDS
            or path.tag != "body"
            and any(child.tag == "h1" for child in path.children.values())
        ):
            emphasis = max(emphasis, _LIKELY_CONTENT_WEIGHT)
        if path.tag in _ARTICLE_TAGS:
            hints[path] = _MarkupHints(
                trust,
                max(
                    emphasis,
                    (
                        _DECLARED_CONTENT_WEIGHT
                        if path in headline_ancestors
                        else _LIKELY_CONTENT_WEIGHT
                    ),
                ),
                True,
            )
        else:
            in_article = (
                in_article or path.tag in _WRAPPER_TAGS and bool(words & _ARTICLE_WORDS)
            )
            hints[path] = _MarkupHints(
                trust,
                emphasis,
                in_article,
                in_header or path.tag == "header" or "header" in words,
            )

    for path, hint in hints.items():
        # Exclude everything inside a header except article headings.
        if hint.in_header and not (hint.in_article and path.tag in HEADING_TAGS):
            hints[path] = hint._replace(trust=0)
    return hints


def _smooth_scores(
    paths: list[TagPath],
    scores: dict[TagPath, float],
    hints: dict[TagPath, _MarkupHints],
) -> dict[TagPath, float]:
    """Propagate scores through the path tree, decaying them at each wrapper, and keep the maximum for each path.

    Scores propagate without decay between sibling blocks and within a single article.
    """
    wrappers = (
        path
        for path in paths[1:]
        if path.tag in _WRAPPER_TAGS and not hints[path.parent].in_article
    )
    boundaries = {*wrappers, *(path for path in paths if path.tag in _ARTICLE_TAGS)}
    propagated = {path: scores.get(path, 0.0) for path in paths}
    for path in reversed(paths[1:]):
        propagated[path.parent] = max(
            propagated[path.parent],
            propagated[path] * (_WRAPPER_EXIT_DECAY if path in boundaries else 1),
        )
    for path in paths[1:]:
        propagated[path] = max(
            propagated[path],
            propagated[path.parent]
            * (_WRAPPER_ENTRY_DECAY if path in boundaries else 1),
        )
    top_path_trust = hints[max(scores, key=scores.get)].trust
    return {
        path: max(score, propagated[path] * min(hints[path].trust / top_path_trust, 1))
        for path, score in scores.items()
    }
