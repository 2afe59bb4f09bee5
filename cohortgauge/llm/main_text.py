"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

The method follows Pasternack and Roth, "Extracting article text from the web with maximum
subsequence segmentation" (2009). Words score positively and tags negatively, and a single pass
finds the contiguous span with the highest sum. Hints from an element's name, role and classes scale
all scores inside it, so a wrapper around the whole page has no effect, regardless of its name.
Blocks in the selected span weighted far below its best block, such as adverts, are then dropped.

A perceptron learns the weights of token kinds and hints from labelled pages, starting from the
priors below. Updates are applied in log space, so scores never change sign.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from itertools import product
from math import exp

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, octet_length, pmod, xxhash64

from cohortgauge.llm.markup import ARTICLE_WORDS, Block, Page, parse_page
from cohortgauge.llm.tasks import CachedBroadcast, apply_text_udf
from cohortgauge.operators.frames import alias_columns
from cohortgauge.sources.scratch import staged

# Score of each kind of word or tag before training. A leaf is a container with no nested blocks.
PRIOR_SCORES = {
    "title text": 3.0,
    "heading text": 1.0,
    "text": 1.0,
    "link text": 0.05,
    "inline": -0.05,
    "prose": -0.4,
    "leaf": -1.0,
    "container": -12.0,
    "article": -12.0,
}
# Elements, ARIA roles and class name words that indicate definite or possible boilerplate,
# followed by the initial log factors for both boilerplate and article hints.
_SURELY_OTHER = """<aside> <dialog> <footer> <form> <header> <menu> <nav>
    role=alert role=alertdialog role=banner role=complementary role=contentinfo role=dialog
    role=form role=menu role=navigation role=search
    ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright footer header masthead menu modal nav navbar navigation newsletter pagination
    popup promo replies reply sidebar signup sponsor sponsored subscribe""".split()
_MAYBE_OTHER = "aside banner foot notice related share social widget".split()
PRIOR_HINTS = {
    **dict.fromkeys(_SURELY_OTHER, -7.0),
    **dict.fromkeys(_MAYBE_OTHER, -3.5),
    **dict.fromkeys(sorted(ARTICLE_WORDS), 1.0),
    **dict.fromkeys(["<article>", "role=article"], 1.0),
    **dict.fromkeys(["<main>", "role=main"], 7.0),
}
# Score multiplier for tags between a heading and its text, for tags inside the page's declared
# article element, and for words outside that element.
_DISCOUNT = 0.02
# Minimum score (half a plain word) for a single block or a list of links to count as main text.
_LEAST_SCORE = 0.5
# Drop a block if its scale factor is below this fraction of that of the span's best block.
_LEAST_SCALE = 0.12

_EPOCHS = 2
_FIRST_STEPS = {"kind": 0.1, "hint": 0.5}
_MAX_LOG_FACTORS = {"kind": 4.0, "hint": 8.0}
_DRAWS = 2**53


@dataclass(frozen=True)
class Weights:
    """Learned log multipliers for the priors, keyed by feature type ("kind" or "hint") and name."""

    log_factors: Mapping[tuple[str, str], float] = field(default_factory=dict)

    def main_text(self, source: bytes) -> str:
        """Parse a page's HTML and return the joined text of its ``main_blocks``."""
        return _joined(
            self.main_blocks(parse_page(source.decode("utf-8-sig", errors="replace")))
        )

    def main_blocks(self, page: Page) -> list[Block]:
        """Return the whole blocks overlapping the top-scoring span, excluding low-weight ones."""
        scales = self.scales(page)
        scores = self._scores(page, scales)
        best_span = best_stretch(scores)
        candidates = [
            block for block in page.blocks if _ranges_overlap(block.span, best_span)
        ]
        kinds = [
            page.elements[_get_block_element(page, block)].text_kind
            for block in candidates
        ]
        is_low_score = sum(scores[best_span.start : best_span.stop]) < _LEAST_SCORE
        if is_low_score and len(kinds) - kinds.count("link text") < 2:
            return []
        return _drop_low_weight_blocks(page, candidates, scales)

    def scales(self, page: Page) -> list[float]:
        """Return each element's scale factor, capped at 1: positive hints only offset penalties."""
        log_scales = [0.0]
        for element in page.elements[1:]:
            hint_score = sum(
                strength
                * (PRIOR_HINTS.get(hint, 0) + self.log_factors.get(("hint", hint), 0))
                for hint, strength in element.hints.items()
            )
            log_scales.append(min(log_scales[element.parent] + hint_score, 0))
        return list(map(exp, log_scales))

    def _scores(self, page: Page, scales: list[float]) -> list[float]:
        get_log_factor = self.log_factors.get
        article_idx = _find_article_element(page, scales)
        kind_scores = {
            k: prior * exp(get_log_factor(("kind", k), 0))
            for k, prior in PRIOR_SCORES.items()
        }
        scores = []
        last_opened = 0
        follows_heading = False
        for element_idx, text, _ in page.tokens:
            element = page.elements[element_idx]
            if text is None:
                score = kind_scores[element.kind]
                opens_after_heading = follows_heading and element_idx > last_opened
                is_discounted = (
                    opens_after_heading
                    or article_idx
                    and element.article == article_idx != element_idx
                )
                last_opened = max(last_opened, element_idx)
            else:
                score = kind_scores[element.text_kind] * _estimate_word_count(text)
                is_discounted = article_idx and element.article != article_idx
                if score:
                    follows_heading = element.text_kind in (
                        "title text",
                        "heading text",
                    )
            scores.append(
                score * scales[element_idx] * (_DISCOUNT if is_discounted else 1)
            )
        return scores


def best_stretch(scores: Iterable[float]) -> range:
    """Return the index range of the first maximum-sum subarray, empty if no sum is positive."""
    best_span, best_total = range(0), 0.0
    start, total = 0, 0.0
    for idx, score in enumerate(scores):
        if total <= 0:
            start, total = idx, 0.0
        total += score
        if total > best_total:
            best_span = range(start, idx + 1)
            best_total = total
    return best_span


def extract_main_text(
    pages: DataFrame, weights: Weights, *, html: str = "html", output: str = "text"
) -> DataFrame:
    """Add the main text extracted from each full page, replacing any column named ``output``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a blank line. Null, empty and boilerplate-only pages produce an empty string. Extraction is
    deterministic and reads only the ``html`` column. Empty input returns an empty DataFrame.
    """
    broadcast_weights = CachedBroadcast(pages.sparkSession, weights)
    text = apply_text_udf(
        lambda page: broadcast_weights.value.main_text(page), html, "string"
    )
    return pages.withColumn(output, text)


def sample_pages(pages: DataFrame, n_pages: int, *, html: str = "html") -> DataFrame:
    """Return a deterministic sample of about ``n_pages`` (never more), deduplicated by HTML."""
    hash_fraction = pmod(xxhash64(html), _DRAWS) / _DRAWS
    sampled = pages.filter(isnotnull(html) & (hash_fraction * pages.count() < n_pages))
    return staged(sampled.dropDuplicates([html]).orderBy(hash_fraction).limit(n_pages))


def label_by_markup(
    pages: DataFrame, *, html: str = "html", output: str = "text"
) -> DataFrame:
    """Add the text of each page's dominant ``article`` or ``main`` element, or null if it has none.

    These pages mark their main text explicitly, so they can substitute for hand-labelled data.
    """
    return pages.withColumn(
        output, apply_text_udf(_extract_declared_text, html, "string")
    )


def fit(
    labelled: DataFrame,
    *,
    html: str = "html",
    text: str = "text",
    max_pages: int = 1000,
    max_page_bytes: int = 2**17,
) -> Weights:
    """Fit weights on pages labelled with their main ``text`` (blocks separated by blank lines).

    Samples up to ``max_pages`` pages of at most ``max_page_bytes`` each, including the label. Rows
    with a null page or label, or whose label is not found on the page, are ignored. If no usable
    rows remain, the prior scores are left unchanged.
    """
    examples = labelled.select(*alias_columns(html=col(html), text=col(text)))
    usable = examples.filter(
        octet_length("html") + octet_length("text") <= max_page_bytes
    )
    return _fit_weights(sorted(sample_pages(usable, max_pages).collect()))


def _fit_weights(labelled: list[tuple[str, str]]) -> Weights:
    """Train the perceptron on (HTML, main text) pairs.

    Declared article elements are ignored and each page is also parsed without hints, so the weights
    generalise to pages that lack semantic markup.
    """
    log_factors: Counter = Counter()
    schedule = list(product(range(_EPOCHS), labelled, [False, True]))
    for iteration, (_, (source, known), blind) in enumerate(schedule):
        page = parse_page(source, blind=blind)
        for element in page.elements:
            element.article = 0
        for (feature_type, name), update in _compute_weight_updates(
            page, known, Weights(log_factors)
        ).items():
            step = (
                _FIRST_STEPS[feature_type]
                * (1 - iteration / len(schedule))
                * _clip(update, 1)
            )
            unclipped = log_factors[feature_type, name] + step
            log_factors[feature_type, name] = _clip(
                unclipped, _MAX_LOG_FACTORS[feature_type]
            )
    return Weights(dict(log_factors))


def _compute_weight_updates(page: Page, known: str, weights: Weights) -> Counter:
    """Compute the perceptron updates for one labelled page.

    False negatives raise word weights and lower tag weights; false positives do the opposite.
    """
    expected = _find_matching_blocks(known, page.blocks)
    predicted = weights.main_blocks(page)
    updates: Counter = Counter()
    if not expected:
        return updates
    expected_span = _get_covering_span(expected)
    for token_idx in set(expected_span).symmetric_difference(
        _get_covering_span(predicted)
    ):
        element_idx, text, _ = page.tokens[token_idx]
        kind = (
            page.elements[element_idx].kind
            if text is None
            else page.elements[element_idx].text_kind
        )
        # The plain text weight stays fixed because all other scores are relative to it.
        if kind != "text" and not (text and text.isspace()):
            updates["kind", kind] += (
                1 if (token_idx in expected_span) == (text is not None) else -1
            )

    underweighted = _find_enclosing_elements(page, set(expected).difference(predicted))
    overweighted = _find_enclosing_elements(page, predicted) - _find_enclosing_elements(
        page, expected
    )
    for sign, element_indices in (1, underweighted), (-1, overweighted):
        for element_idx in sorted(element_indices):
            for hint, strength in page.elements[element_idx].hints.items():
                updates["hint", hint] += sign * strength
    return updates


def _find_enclosing_elements(page: Page, blocks: Iterable[Block]) -> set[int]:
    element_indices = set()
    for block in blocks:
        element_idx = _get_block_element(page, block)
        while element_idx not in element_indices:
            element_indices.add(element_idx)
            element_idx = page.elements[element_idx].parent
    return element_indices


def _find_matching_blocks(known: str, blocks: list[Block]) -> list[Block]:
    """Return the blocks that align with the labelled main text."""
    expected = [" ".join(block.split()) for block in known.split("\n\n")]
    matches = SequenceMatcher(
        None, [block.text for block in blocks], expected
    ).get_matching_blocks()
    return [
        block for start, _, size in matches for block in blocks[start : start + size]
    ]


def _drop_low_weight_blocks(
    page: Page, blocks: list[Block], scales: list[float]
) -> list[Block]:
    scaled = [(scales[_get_block_element(page, block)], block) for block in blocks]
    best_scale, _ = max(
        scaled, key=lambda pair: pair[0] * len(pair[1].text), default=(0, None)
    )
    return [block for scale, block in scaled if scale >= _LEAST_SCALE * best_scale]


def _find_article_element(page: Page, scales: list[float]) -> int:
    """Return the index of the article element with the most scaled text, or 0 if it is too small.

    It must contain most of the page's scaled text, or only a small fraction if it has a title.
    """
    sizes: Counter[int] = Counter()
    titled_articles = {
        e.article
        for e in page.elements
        if e.text_kind == "title text" and e.n_characters
    }
    for element_idx, text, _ in page.tokens:
        if text is not None and page.elements[element_idx].text_kind != "link text":
            sizes[page.elements[element_idx].article] += (
                len(text.strip()) * scales[element_idx]
            )
    largest = max(sorted(sizes.keys() - {0}), key=sizes.get, default=0)
    min_fraction = _DISCOUNT if largest in titled_articles else 0.5
    return largest if sizes[largest] > min_fraction * sizes.total() else 0


def _extract_declared_text(source: bytes) -> str | None:
    page = parse_page(source.decode("utf-8-sig", errors="replace"))
    scales = Weights().scales(page)
    if article_idx := _find_article_element(page, scales):
        blocks = [
            b
            for b in page.blocks
            if page.elements[_get_block_element(page, b)].article == article_idx
        ]
        return _joined(_drop_low_weight_blocks(page, blocks, scales))
    return None


def _get_block_element(page: Page, block: Block) -> int:
    return page.tokens[block.span.start].element


def _joined(blocks: Iterable[Block]) -> str:
    return "\n\n".join(block.text for block in blocks)


def _clip(value: float, limit: float) -> float:
    return max(-limit, min(value, limit))


def _estimate_word_count(text: str) -> int:
    """Count words, falling back to a tenth of the characters for scripts written without spaces."""
    words = text.split()
    return max(len(words), sum(map(len, words)) // 10)


def _ranges_overlap(left: range, right: range) -> bool:
    return left.start < right.stop and right.start < left.stop


def _get_covering_span(blocks: Sequence[Block]) -> range:
    return range(blocks[0].span.start, blocks[-1].span.stop) if blocks else range(0)
