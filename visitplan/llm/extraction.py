"""Extract the main text of web pages using a graphical model over the DOM tree.

Each node is a *wrapper* (an ancestor of the article), *content* or *boilerplate*. Parent-child
potentials let the model keep a short line inside the article and drop a long one in a sidebar. A
text block is kept if its marginal probability of being content is at least 0.5.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from visitplan.llm.dom import Node, parse_html
from visitplan.llm.fitting import bounded_sample
from visitplan.llm.page_features import (
    FEATURES,
    extract_node_features,
    propagate_to_descendants,
    subtree_sums,
    strip_semantic_hints,
)
from visitplan.llm.tree_model import Forest, Tree, TreeModel, fit, infer_marginals
from visitplan.llm.workers import map_texts, python_text

WRAPPER, CONTENT, BOILERPLATE = range(3)
MAX_TRAINING_PAGES = 200
MAX_TRAINING_NODES = 3_000

# Initial weights for training, and the fallback for features absent from the training data.
_PRIOR_WEIGHTS = {
    "prose_share": (1, 0.5, -6),
    "text": (-20, -1, 0),
    "length": (0, 3, 0),
    "sentence": (0, 0.5, 0),
    "paragraph": (0, 1.5, 0),
    "item": (0, 2, 0),
    "headline": (0, 2, 0),
    "notice": (0, -2, 0),
    "link_share": (0, -3.5, 0),
    "in_furniture": (-4, -10, 0),
    "in_article": (0, 3, 0),
    "beside_article": (-2, -4, 0),
    "beside_story": (-1, -2.5, 0),
    "content_name": (0.5, 1.5, 0),
}
PRIOR_MODEL = TreeModel(
    weights=np.array([_PRIOR_WEIGHTS[feature] for feature in FEATURES], float),
    coupling=np.log([[0.2, 0.05, 0.75], [1e-6, 0.97, 0.03], [1e-6, 1e-6, 1]]),
)
_EXAMPLE_SCHEMA = pa.schema(
    {
        "parents": pa.list_(pa.int64()),
        "depths": pa.list_(pa.int64()),
        "features": pa.list_(pa.float32()),
        "states": pa.list_(pa.int64()),
    }
)


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Add a ``text`` column with all content blocks of ``html``, space-joined in document order.

    Character references are decoded and whitespace within a block is collapsed. Null or empty
    HTML and pages without content produce an empty string. Does not trigger a shuffle.
    """

    def extract_batch(htmls: pa.Array) -> dict[str, list[str]]:
        parsed_pages = [parse_html(html) for html in htmls.to_pylist()]
        if not parsed_pages:
            return {"text": []}
        forest = Forest([_build_tree(nodes) for nodes in parsed_pages])
        is_content = (infer_marginals(model, forest)[0][:, CONTENT] >= 0.5).tolist()
        texts = [
            " ".join(
                node.text
                for i, node in enumerate(nodes, start)
                if node.text and is_content[i]
            )
            for nodes, start in zip(parsed_pages, forest.starts)
        ]
        return {"text": texts}

    return pages.withColumns(map_texts(extract_batch, {"text": pa.string()}, "html"))


def train_extractor(
    pages: DataFrame, label_col: str | None = None, max_pages: int = MAX_TRAINING_PAGES
) -> TreeModel:
    """Fit the model on at most ``max_pages`` pages, sampled by the hash of ``page_id``.

    ``label_col`` names the column with each page's ground-truth main text. If omitted, labels are
    derived from each page's article or main element. Every page is also included with its semantic
    hints stripped, so the model generalises to pages without them. Pages that cannot be labelled
    or exceed `MAX_TRAINING_NODES` nodes are skipped; if none remain, `PRIOR_MODEL` is returned.
    """

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch.to_pylist()):
            nodes = parse_html(page["html"])
            if len(nodes) > MAX_TRAINING_NODES:
                continue
            blocks = (
                _align_blocks_to_text(nodes, page[label_col])
                if label_col
                else _find_article_blocks(nodes)
            )
            for variant in (
                () if blocks is None else (nodes, strip_semantic_hints(nodes))
            ):
                columns = [
                    *map(np.ravel, _build_tree(variant)),
                    _label_node_states(nodes, blocks),
                ]
                yield pa.record_batch(
                    [[column] for column in columns], schema=_EXAMPLE_SCHEMA
                )

    eligible_pages = pages.dropna(subset=label_col) if label_col else pages
    texts = eligible_pages.select(
        "page_id", *map(python_text, ["html", label_col] if label_col else ["html"])
    )
    sample = bounded_sample(texts, F.xxhash64("page_id"), max_pages)
    table = sample.mapInArrow(
        build_examples, from_arrow_schema(_EXAMPLE_SCHEMA)
    ).toArrow()
    if not len(table):
        return PRIOR_MODEL

    parents, depths, features, states = (
        table[name].to_numpy() for name in _EXAMPLE_SCHEMA.names
    )
    trees = list(
        map(
            Tree,
            parents,
            depths,
            (values.reshape(-1, len(FEATURES)) for values in features),
        )
    )
    # Ground-truth labels get full weight. Weakly labelled pages may share a template, so together
    # they are weighted as a single example.
    prior_strength = 1 if label_col else len(trees)
    return fit(PRIOR_MODEL, Forest(trees), np.concatenate(states), prior_strength)


def _build_tree(nodes: list[Node]) -> Tree:
    parents, depths = np.array([(node.parent, node.depth) for node in nodes]).T
    return Tree(parents, depths, extract_node_features(nodes))


def _find_article_blocks(nodes: list[Node]) -> set[int] | None:
    """Return the indices of text blocks inside the article element, or None if there are none."""
    article_indices = np.flatnonzero(
        extract_node_features(nodes)[:, FEATURES.index("in_article")]
    ).tolist()
    return {index for index in article_indices if nodes[index].text} or None


def _align_blocks_to_text(nodes: list[Node], main_text: str) -> set[int] | None:
    """Return the fewest blocks that concatenate to ``main_text`` in document order, or None."""
    target = "".join(f"{word} " for word in main_text.split())
    best_by_offset: dict[int, tuple[int, ...]] = {0: ()}
    for index, node in enumerate(nodes):
        for offset, blocks in list(best_by_offset.items()) if node.text else ():
            if target.startswith(f"{node.text} ", offset):
                end = offset + len(node.text) + 1
                candidate = (*blocks, index)
                best_by_offset[end] = min(
                    candidate, best_by_offset.get(end, candidate), key=len
                )
    return set(best_by_offset[len(target)]) if len(target) in best_by_offset else None


def _label_node_states(nodes: list[Node], blocks: set[int]) -> np.ndarray:
    """Label each node as wrapper, content or boilerplate.

    The lowest common ancestor of the content blocks is content, and its ancestors are wrappers.
    """
    block_counts = subtree_sums(nodes, [index in blocks for index in range(len(nodes))])
    content_root = max(
        index
        for index, node in enumerate(nodes)
        if node.tag and block_counts[index] == block_counts[0]
    )
    in_subtree = propagate_to_descendants(
        nodes, [index == content_root for index in range(len(nodes))]
    )
    return np.where(block_counts, np.where(in_subtree, CONTENT, WRAPPER), BOILERPLATE)
