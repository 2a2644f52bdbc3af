"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A logistic classifier scores each block with its log odds of being content, which set the capacity of its edge to the
source or the sink. Adjacent blocks and sibling blocks are connected by edges whose capacity decreases with tree
distance. The minimum cut is then the most likely labelling of the whole page: a short or link-heavy line gets the same
label as the surrounding paragraphs, and an isolated sentence in a menu is dropped with that menu. Block and edge
weights are fitted jointly on pages with a ground-truth main text.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode

from featurekiln.llm.batches import as_objects, per_text, to_struct_array
from featurekiln.llm.block_features import (
    PageFeatures,
    BlockFeatures,
    EdgeFeatures,
    extract_page_features,
)
from featurekiln.llm.corpus import sanitize_text, sample_by_key, with_struct_fields
from featurekiln.llm.html_blocks import Page, parse_page
from featurekiln.llm.min_cut import minimum_cut
from featurekiln.llm.page_layout import LINE_CHARS

# L2 penalty on each weight's distance from its prior, relative to the log loss summed over all blocks.
PRIOR_STRENGTH = 1.0
NEWTON_STEPS = 25
MAX_OPEN_ALIGNMENTS = 4
# Scale factor for converting log odds to integer capacities.
CAPACITY_SCALE = 1000


class Weights(NamedTuple):
    features: BlockFeatures
    ties: EdgeFeatures

    @classmethod
    def of(cls, values: list[float]) -> Weights:
        """Build weights from a flat list. Edge weights are clipped at 0 because capacities cannot be negative."""
        n_features = len(BlockFeatures._fields)
        return cls(
            BlockFeatures(*values[:n_features]),
            EdgeFeatures(*[max(value, 0.0) for value in values[n_features:]]),
        )

    def graph(
        self, page_features: PageFeatures
    ) -> tuple[list[int], list[tuple[int, int, int]]]:
        """Return each block's gain from being labelled as content, and the edges with their capacities."""
        gains = [
            round(CAPACITY_SCALE * math.sumprod(self.features, block))
            for block in page_features.features
        ]
        return gains, [
            (*nodes, round(CAPACITY_SCALE * math.sumprod(self.ties, edge)))
            for *nodes, edge in page_features.ties
        ]


ZERO_WEIGHTS = Weights.of(
    [0.0] * (len(BlockFeatures._fields) + len(EdgeFeatures._fields))
)
# Fitted by ``fit_block_weights`` with a zero prior on 1,000 synthetic test pages with random layouts.
DEFAULT_WEIGHTS = Weights(
    BlockFeatures(
        constant=-3.17,
        length=0.12,
        link_share=-3.35,
        ends_sentence=0.09,
        is_prose=1.40,
        is_linked_item=-2.06,
        opens_as_notice=-5.53,
        claims_rights=-8.24,
        is_inset=-2.66,
        is_headline=6.64,
        in_core=1.81,
        in_article=0.78,
        is_declared=0.88,
        is_on_bare_page=1.30,
        is_before_headline=-2.77,
        is_enclosed=1.18,
        in_own_header=1.18,
        is_only_body=2.95,
        tagged=-5.60,
        named=-3.18,
        hinted=0.43,
        header=-0.20,
        post=-0.94,
        signed=-3.28,
        appendix=-2.82,
        maybe_appendix=-2.58,
    ),
    EdgeFeatures(adjacent=1.04, closeness=3.77, siblings=3.81),
)


def _label_blocks(page: Page, main_text: str) -> list[bool]:
    """Label as content the ordered subsequence of blocks that covers the most of ``main_text``.

    A short block could match anywhere, so it must start exactly where the previous match ends. Even then it may be a
    false match, so several alignments are tracked.
    """
    reference = f" {' '.join(main_text.split())} "
    alignments = {0: None}
    for block_idx, block in enumerate(page.blocks):
        for offset in heapq.nlargest(MAX_OPEN_ALIGNMENTS, alignments):
            search_end = (
                None if len(block.text) >= LINE_CHARS else offset + len(block.text) + 2
            )
            if (
                match_start := reference.find(f" {block.text} ", offset, search_end)
            ) >= 0:
                alignments.setdefault(
                    match_start + len(block.text) + 1, (block_idx, offset)
                )
    labels = [False] * len(page.blocks)
    end = max(alignments)
    while end:
        block_idx, end = alignments[end]
        labels[block_idx] = True
    return labels


def page_examples(html: str, main_text: str) -> list[list[float]]:
    """Build a page's training rows: block features, edge features signed by the neighbours' labels, and the label.

    Each block yields one pseudo-likelihood example, conditioned on its neighbours (Besag, 1975). The mean of each run
    of connected blocks with the same label yields another, since edges cannot explain the label of a whole run.
    """
    page = parse_page(html)
    (features, edges), labels = extract_page_features(page), np.array(
        _label_blocks(page, main_text), bool
    )
    run_continuations = [
        dst for src, dst, edge in edges if edge.adjacent and labels[src] == labels[dst]
    ]
    block_ids, examples = np.arange(len(labels)), []
    for group_ids in (block_ids, np.cumsum(~np.isin(block_ids, run_continuations)) - 1):
        block_sums = np.zeros((len(labels), len(BlockFeatures._fields)))
        edge_sums = np.zeros((len(labels), len(EdgeFeatures._fields)))
        np.add.at(block_sums, group_ids, np.reshape(features, block_sums.shape))
        for src, dst, edge_features in (
            edge for edge in edges if group_ids[edge[0]] != group_ids[edge[1]]
        ):
            edge_sums[group_ids[[src, dst]]] += np.outer(
                2 * labels[[dst, src]] - 1, edge_features
            )
        unique_ids, first_idx, sizes = np.unique(
            group_ids, return_index=True, return_counts=True
        )
        means = np.hstack([block_sums, edge_sums])[unique_ids] / sizes[:, None]
        examples += np.column_stack([means, labels[first_idx]]).round(1).tolist()
    return examples


def estimate_weights(
    examples: np.ndarray, counts: np.ndarray, prior: Weights
) -> Weights:
    inputs = examples[:, :-1]
    labels = examples[:, -1]
    prior_weights = np.concatenate(prior)
    weights = np.zeros(len(prior_weights))
    for _ in range(NEWTON_STEPS):
        probs = (1 + np.tanh(inputs @ weights / 2)) / 2
        gradient = inputs.T @ (counts * (probs - labels)) + PRIOR_STRENGTH * (
            weights - prior_weights
        )
        hessian = inputs.T * (
            counts * probs * (1 - probs)
        ) @ inputs + PRIOR_STRENGTH * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, gradient)
    return Weights.of(weights.tolist())


def fit_block_weights(
    pages: DataFrame,
    main_text: str,
    key: str = "page_id",
    html: str = "html",
    prior: Weights = DEFAULT_WEIGHTS,
    max_pages: int = 1000,
) -> Weights:
    """Fit the weights on up to ``max_pages`` pages with a non-null ``main_text``, sampled by key hash.

    Identical examples are aggregated into counts before being collected to the driver. Returns ``prior`` if no page
    has both a main text and at least one block.
    """

    def build_examples(htmls: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(page_examples, as_objects(htmls), as_objects(texts)),
            pa.list_(pa.list_(pa.float64())),
        )

    sample = sample_by_key(
        pages.select(key, html, main_text).dropna(subset=main_text), key, max_pages
    )
    examples = arrow_udf(build_examples, "array<array<double>>").asNondeterministic()(
        sanitize_text(html), sanitize_text(main_text)
    )
    exploded = sample.select(examples.alias("examples")).select(
        explode("examples").alias("example")
    )
    example_counts = sorted(exploded.groupBy("example").count().collect())
    return (
        estimate_weights(*map(np.array, zip(*example_counts)), prior)
        if example_counts
        else prior
    )


def extract_content_blocks(html: str, weights: Weights = DEFAULT_WEIGHTS) -> list[str]:
    """Return the text of each block on the content side of the page's minimum cut."""
    page = parse_page(html)
    return [
        block.text
        for block, is_content in zip(
            page.blocks, minimum_cut(*weights.graph(extract_page_features(page)))
        )
        if is_content
    ]


def extract_main_text(
    pages: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    html: str = "html",
    separator: str = " ",
) -> DataFrame:
    """Add the columns ``text`` (each page's content blocks joined by ``separator``) and ``n_blocks`` (their count).

    Pages are processed independently without a shuffle, so duplicate rows are preserved and empty input returns no
    rows. Null or empty HTML and boilerplate-only pages produce an empty string. Malformed markup is parsed on a
    best-effort basis, and a block is excluded if both labels are equally likely.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        contents = [extract_content_blocks(page, weights) for page in as_objects(batch)]
        return to_struct_array(
            {
                "text": pa.array(map(separator.join, contents)),
                "n_blocks": pa.array(map(len, contents)),
            }
        )

    return with_struct_fields(
        pages, per_text(extract_batch, html, "text string, n_blocks bigint")
    )
