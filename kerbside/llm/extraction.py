"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

A page is a sequence of words and tags. Each has a *kind*, such as a word in a link in a list item,
and labelled pages give the share ``p`` of each kind that falls within the main text. The log odds
``log p - log(1 - p)`` are split in two: words score the positive term and tags the negative
term. A single scan then finds the span with the highest total score. Words in elements that the
markup identifies as boilerplate are ignored, so an advert in the middle of an article is excluded too.
On pages without an article landmark, words outside the largest group of paragraphs are down-weighted.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, isnotnull, lit, xxhash64

from kerbside.llm.batches import apply_to_texts, iter_strings
from kerbside.llm.frames import bounded_sample, stage
from kerbside.llm.markup import Element, Token, blocks, plain_text, read_page

# Prior share of each element's tags and words that falls within the main text.
# All other elements are treated as a div, which bounds the number of token kinds.
_PRIOR_SHARES = (
    dict.fromkeys(
        "p blockquote pre br b i em strong code sub sup h1 article".split(), 0.9
    )
    | dict.fromkeys("h2 h3 h4 h5 h6 figure figcaption img a span".split(), 0.6)
    | dict.fromkeys("ul ol li dl dt dd table tbody thead tr td th".split(), 0.5)
    | dict.fromkeys("div section main body".split(), 0.3)
)
_PRIOR_LINK_WORD_SHARE = 0.05
_PRIOR_SHARES_BY_POSITION = {"inside": 0.99, "outside": 0.01}
# Strength of the prior, as a pseudo-count of labelled pages.
_PRIOR_PAGES = 5
_CONTAINER_TAGS = frozenset("article body div main section td".split())
_OUTLYING_WORD_WEIGHT = 0.15
# Prefilter that matches every page with an article landmark. Only parsing can rule out its false positives.
_LANDMARK_HINT_PATTERN = r"(?i)(?:<|role\W+)(?:article|main)"


@dataclass(frozen=True)
class TokenWeights:
    """Token scoring model. ``counts`` maps each token kind to its labelled page count and summed main-text shares.

    A tag is weighted ``tag_cost`` times as heavily as a word with the complementary share. Without
    ``counts``, the weights are based on the priors alone.
    """

    counts: Mapping[tuple[str, str, str], tuple[int, float]] = field(
        default_factory=dict
    )
    tag_cost: float = 3.25

    def weight(self, kind: tuple[str, str, str]) -> float:
        """Score one word or tag of the given (place, role, element) kind: positive for words, negative for tags."""
        place, role, tag_name = kind
        element_prior = (
            _PRIOR_LINK_WORD_SHARE if role == "link" else _PRIOR_SHARES[tag_name]
        )
        n_pages, share_sum = self.counts.get(kind, (0, 0.0))
        share = (
            share_sum
            + _PRIOR_PAGES * _PRIOR_SHARES_BY_POSITION.get(place, element_prior)
        ) / (n_pages + _PRIOR_PAGES)
        # Clip the share: even if all labelled pages agree, the element alone is never conclusive.
        epsilon = 0.1 if place == "unmarked" else 0.01
        share = min(max(share, epsilon), 1 - epsilon)
        return (
            self.tag_cost * math.log(share) if role == "tag" else -math.log(1 - share)
        )

    def main_texts(self, pages: pa.Array) -> pa.Array:
        """Extract the main text of each page."""
        weights, texts = {}, []
        for tokens in map(read_page, iter_strings(pages)):
            kinds = list(_classify_tokens(tokens, _has_landmark(tokens)))
            weights |= {
                kind: self.weight(kind) for kind, _ in kinds if kind not in weights
            }
            texts.append(
                plain_text(
                    tokens[
                        find_max_subarray(
                            [weights[kind] * count for kind, count in kinds]
                        )
                    ]
                )
            )
        return pa.array(texts, pa.string())


def extract_main_text(
    pages: DataFrame, weights: TokenWeights = TokenWeights()
) -> DataFrame:
    """Add a ``text`` column with the article in each row's ``html``, with boilerplate removed. Keeps all rows.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space. The text is empty if the page is null or has no words outside boilerplate. Unclosed and
    unmatched tags are tolerated. If several spans have the same score, the first is used.
    """
    return pages.withColumn(
        "text", apply_to_texts(weights.main_texts, "string", col("html"))
    )


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the first slice with the highest positive sum (Kadane's algorithm); empty if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for end, score in enumerate(scores, 1):
        current_sum += score
        if current_sum > best_sum:
            best_span = slice(start, end)
            best_sum = current_sum
        elif current_sum <= 0:
            start, current_sum = end, 0.0
    return best_span


def fit_token_weights(labelled_df: DataFrame) -> TokenWeights:
    """Fit token weights on all rows of ``html`` and ``text``, the page's ground-truth main text.

    The text must consist of whole blocks of the page, in order. Rows whose text is null, empty or
    cannot be aligned this way are ignored. All pages are weighted equally, regardless of length.
    """
    schema = "place string, role string, element string, share double"
    shares = apply_to_texts(
        _compute_main_text_shares, f"array<struct<{schema}>>", col("html"), col("text")
    )
    totals_df = (
        labelled_df.select(inline(shares))
        .groupBy("place", "role", "element")
        .agg(F.count("*"), F.sum("share"))
    )
    return TokenWeights(
        {
            tuple(kind): (n_pages, share_sum)
            for *kind, n_pages, share_sum in totals_df.collect()
        }
    )


def sample_weakly_labelled_pages(
    pages: DataFrame, max_pages: int = 5_000, seed: int = 0
) -> DataFrame:
    """Sample up to ``max_pages`` pages, using their ``article`` or ``main`` element as a weak label.

    Pages are sampled by a hash of ``page_id`` from those with a non-null id and words in that element.
    Returns their ``html`` and that element's ``text``.
    """

    def extract_landmark_texts(batch: pa.Array) -> pa.Array:
        landmark_tokens = (
            [token for token in read_page(page) if token.element.in_landmark]
            for page in iter_strings(batch)
        )
        return pa.array(map(plain_text, landmark_tokens), pa.string())

    text = apply_to_texts(extract_landmark_texts, "string", col("html"))
    pages = pages.select("page_id", "html").filter(isnotnull("page_id"))
    # The sample takes the lowest hashes, so parse a growing hash range until enough pages have a landmark.
    normalised_hash = xxhash64(lit(seed), "page_id") / 2.0**64 + 0.5
    fraction = 1.25 * max_pages / max(pages.count(), 1)
    while True:
        candidates_df = pages.filter(
            (normalised_hash <= fraction) & col("html").rlike(_LANDMARK_HINT_PATTERN)
        )
        eligible_ids_df = stage(
            candidates_df.filter(text != "").select("page_id").distinct()
        )
        if fraction >= 1 or eligible_ids_df.count() >= max_pages:
            break
        fraction *= 4
    sampled_df = pages.join(bounded_sample(eligible_ids_df, max_pages, seed), "page_id")
    return sampled_df.select("html", text.alias("text"))


def _has_landmark(tokens: list[Token]) -> bool:
    """Return whether ``article`` and ``main`` elements contain the page title or enough text not to be teasers."""
    text_lengths = Counter()
    for element, text in tokens:
        if text and not element.is_furniture and not element.in_link:
            text_lengths[element.in_landmark] += len(text.strip())
    contains_title = any(
        element.in_landmark and element.name == "h1" for element, _ in tokens
    )
    return contains_title or 4 * text_lengths[True] > text_lengths[False]


def _find_outlying_elements(tokens: list[Token]) -> set[Element]:
    """Return the non-title elements outside the container with the most direct text and any that share its path."""
    container_by_element, text_lengths = {}, Counter()
    for element, text in tokens:
        parent_container = container_by_element.get(element.parent, element.parent)
        container_by_element[element] = (
            element if element.name in _CONTAINER_TAGS else parent_container
        )
        if text and not element.is_furniture and not element.in_link:
            text_lengths[container_by_element[element]] += len(text.strip())
    main_container = max(text_lengths, key=text_lengths.get, default=None)
    main_elements = set()
    if main_container is None or main_container.parent is None:
        return set()
    for element in container_by_element:
        if (
            element.path == main_container.path
            or element.name == "h1"
            or element.parent in main_elements
        ):
            main_elements.add(element)
    return container_by_element.keys() - main_elements


def _classify_tokens(
    tokens: list[Token], use_landmarks: bool
) -> Iterator[tuple[tuple[str, str, str], float]]:
    """Yield each token's (place, role, element) kind and its weighted word or tag count."""
    outlying_elements = set() if use_landmarks else _find_outlying_elements(tokens)
    for element, text in tokens:
        place = (
            "unmarked"
            if not use_landmarks
            else "inside" if element.in_landmark else "outside"
        )
        if text is None:
            # Penalise a boilerplate element once, regardless of how many tags are nested in it.
            role = "tag"
            tag_name = element.name
            count = int(not element.parent.is_furniture)
        else:
            role = "link" if element.in_link else "word"
            tag_name = element.block
            count = (
                0
                if element.is_furniture
                else _count_words(text)
                * (_OUTLYING_WORD_WEIGHT if element in outlying_elements else 1)
            )
        yield (place, role, tag_name if tag_name in _PRIOR_SHARES else "div"), count


def _count_words(text: str) -> int:
    """Count whitespace-separated words, or one word per eight characters for scripts that use few spaces."""
    words = text.split()
    return max(len(words), sum(map(len, words)) // 8)


def _compute_main_text_shares(pages: pa.Array, texts: pa.Array) -> pa.Array:
    """Compute the share of each token kind that falls within the labelled text, per page."""
    page_shares = []
    for tokens, text in zip(map(read_page, iter_strings(pages)), iter_strings(texts)):
        inside_counts, total_counts = Counter(), Counter()
        if span := _find_token_span(tokens, " ".join(text.split())):
            # A page with landmarks also serves as a training example for pages without them.
            for use_landmarks in {False, _has_landmark(tokens)}:
                for index, (kind, count) in enumerate(
                    _classify_tokens(tokens, use_landmarks)
                ):
                    total_counts[kind] += count
                    inside_counts[kind] += count * (index in span)
        page_shares.append(
            [
                (*kind, inside_counts[kind] / count)
                for kind, count in total_counts.items()
                if count
            ]
        )
    kind_fields = [(name, pa.string()) for name in ("place", "role", "element")]
    return pa.array(
        page_shares, pa.list_(pa.struct([*kind_fields, ("share", pa.float64())]))
    )


def _find_token_span(tokens: list[Token], text: str) -> range:
    """Return the token range spanning the blocks that make up ``text``, or an empty range if there is no match."""
    start = matched_length = 0
    for first, last, block in blocks(tokens):
        if matched_length and text.startswith(block, matched_length):
            matched_length += len(block) + 1
        elif len(block) + 1 >= matched_length and text.startswith(block):
            start, matched_length = first, len(block) + 1
        if matched_length > len(text):
            return range(start, last + 1)
    return range(0)
