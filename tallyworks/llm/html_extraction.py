"""Extract the main text of web pages by classifying their nodes with gradient-boosted trees.

The model predicts the log-odds that each node's text is main content. Independent predictions could keep a
paragraph inside a dropped sidebar, so each page is decoded jointly: a subtree is kept, dropped or, for a
penalty, split so that its children are labelled separately. The lowest-cost consistent labelling is selected.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import trees
from tallyworks.llm.arrays import to_list_array, chunk_slices, iter_chunks
from tallyworks.llm.frames import extend, store, text_of
from tallyworks.llm.html_tree import PageTrees
from tallyworks.llm.workers import batch_udf, map_batches
from tallyworks.sources.folders import release

# Penalty, in log-odds, for labelling a node's children separately.
SPLIT_PENALTY = 1.5

# Keep chunks small: pages may be nearly all tags, and every node has about a hundred features.
_CHUNK_BYTES = 1 << 19


def decode(
    parents: Sequence[int],
    log_odds: Sequence[float],
    split_price: float = SPLIT_PENALTY,
) -> list[bool | None]:
    """Label each node's subtree as kept (True), dropped (False) or split (None). Parents must precede children.

    A label that contradicts a node's prediction costs the magnitude of its log-odds. Bottom-up dynamic
    programming minimizes the total cost; if keeping and dropping tie, the subtree is dropped.
    """
    keep_cost = [max(-logit, 0) for logit in log_odds]
    drop_cost = [max(logit, 0) for logit in log_odds]
    split_cost = [math.inf] * len(parents)
    for node in reversed(range(len(parents))):
        if (parent := parents[node]) >= 0:
            keep_cost[parent] += keep_cost[node]
            drop_cost[parent] += drop_cost[node]
            running_cost = (
                split_price if split_cost[parent] == math.inf else split_cost[parent]
            )
            split_cost[parent] = running_cost + min(
                keep_cost[node], drop_cost[node], split_cost[node]
            )
    labels = []
    for node, parent in enumerate(parents):
        label = labels[parent] if parent >= 0 else None
        if label is None and min(keep_cost[node], drop_cost[node]) <= split_cost[node]:
            label = keep_cost[node] < drop_cost[node]
        labels.append(label)
    return labels


def _to_valid_utf8(column: str) -> Column:
    return F.make_valid_utf8(text_of(column))


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield an example per node with text, labelled by whether most of that text is in the page's expected lines."""
    for batch in batches:
        for chunk in chunk_slices(batch.column(0), _CHUNK_BYTES):
            nodes = PageTrees(batch.column(0)[chunk].to_pylist())
            expected_lines = [
                set(text.split("\n")) for text in batch.column(1)[chunk].to_pylist()
            ]
            page_ids = np.cumsum(np.array(nodes.parents) < 0) - 1
            text_lengths = np.array([len(text) for text in nodes.texts])
            is_content = np.array(
                [
                    text in expected_lines[page_id]
                    for text, page_id in zip(nodes.texts, page_ids)
                ]
            )
            chars = nodes.subtree_sums(text_lengths)
            content_chars = nodes.subtree_sums(text_lengths * is_content)
            features = nodes.features().T[chars > 0]
            rows = to_list_array(
                np.arange(len(features) + 1) * features.shape[1], features.ravel()
            )
            yield pa.record_batch(
                {
                    "features": rows,
                    "label": (2 * content_chars > chars)[chars > 0].astype(float),
                }
            )


@dataclass(frozen=True)
class TextExtractor:
    """A main-text extractor using boosted trees whose outputs sum to half the log-odds that a node is main text."""

    ensemble: list[trees.Tree]

    @classmethod
    def train(
        cls, labelled_df: DataFrame, max_iter: int = 20, max_depth: int = 8
    ) -> "TextExtractor":
        """Train on all rows that have both ``html`` and its main ``text``, given as one block per line."""
        pages_df = labelled_df.dropna(subset=["html", "text"]).select(
            _to_valid_utf8("html"), _to_valid_utf8("text")
        )
        examples_df = store(
            map_batches(
                pages_df,
                _build_training_examples,
                "features ARRAY<FLOAT>, label DOUBLE",
            )
        )
        if examples_df.select("label").distinct().count() < 2:
            raise ValueError(
                "the labelled pages must hold both main text and other text"
            )
        classifier = GBTClassifier(
            maxIter=max_iter,
            maxDepth=max_depth,
            stepSize=0.2,
            minInstancesPerNode=20,
            featureSubsetStrategy="0.5",
            seed=0,
        )
        model = classifier.fit(
            examples_df.withColumn("features", array_to_vector("features"))
        )
        release(examples_df)
        return cls(trees.extract_trees(model))

    def main_texts(self, pages: list[str]) -> list[str]:
        nodes = PageTrees(pages)
        has_text = nodes.subtree_sums(np.array([len(text) for text in nodes.texts])) > 0
        log_odds = 2 * trees.total(self.ensemble, nodes.features()) * has_text
        page_blocks = []
        for parent, text, is_content in zip(
            nodes.parents, nodes.texts, decode(nodes.parents, log_odds.tolist())
        ):
            if parent < 0:
                page_blocks.append([])
            elif is_content and text:
                page_blocks[-1].append(text)
        return ["\n".join(blocks) for blocks in page_blocks]

    def extract(self, pages_df: DataFrame, html: str = "html") -> DataFrame:
        """Add a ``text`` column with each full page's main text: one block per line in document order, or empty.

        Character references are decoded, and whitespace within a block, including line breaks, is collapsed to
        one space. Null pages are treated as empty. Rows are processed independently, without a shuffle.
        """

        @batch_udf("text STRING")
        def extract_main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for chunk in iter_chunks(batches, _CHUNK_BYTES):
                yield pa.record_batch(
                    {"text": self.main_texts(chunk.to_pylist())}
                ).to_struct_array()

        return extend(pages_df, extract_main_text(_to_valid_utf8(html)))
