"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical texts into a single node.
2. Emit each node's PartEnum signatures as postings, and drop signatures that no other node shares.
3. Prune as many of each node's most frequent signatures as is safe (prefix filtering). This stops boilerplate and
   shared passages from making every pair a candidate.
4. Form candidate groups from the nodes connected by the remaining signatures. Each text is shuffled to its group
   once, and the exact intersection sizes are computed there.

There are no false negatives or false positives. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.errors import InvalidRequest
from ledgerloom.llm.arrays import (
    counts_to_offsets,
    run_offsets,
    slice_batches,
    ragged_indices,
)
from ledgerloom.llm.documents import (
    DOCUMENT_KEY,
    prefiltered_join,
    with_doc_key,
    run_checkpointed_steps,
    deduplicate_documents,
)
from ledgerloom.llm.partenum import PartEnum
from ledgerloom.llm.postings import Postings, shared_postings
from ledgerloom.llm.tiles import (
    Edges,
    component_members,
    count_edges_within_groups,
    find_group_components,
)
from ledgerloom.llm.words import (
    WHITE_SPACE,
    distinct_per_row,
    find_words,
    build_normalisation_table,
)
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.frames import derive, project, summarise
from ledgerloom.operators.joins import join_dimension
from ledgerloom.session import checkpoint

_FOLD_TABLE = build_normalisation_table(WHITE_SPACE)
_CONTENT = "binary(coalesce(text, ''))"
_MAX_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is tokenized on ASCII whitespace, with A-Z lower-cased. A text with fewer than `shingle_words` words yields
    one shingle. A null text, or one without words, has no shingles and matches nothing, not even its duplicates.
    `docs_per_block` limits how many texts a task compares at once; long texts count as several. Results are exact at
    any threshold, but signature filtering is only effective above 0.6.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    docs_per_block: int = 256

    def __post_init__(self) -> None:
        if not 0.001 <= self.threshold <= 1 or self.shingle_words < 1:
            raise InvalidRequest(
                "the threshold must lie between 0.001 and 1, and a shingle needs a word"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest doc_id in its connected component).

        Duplicate rows each get an output row. `component_id` is null only if every id in the component is null.
        """
        return project(
            self._decide(docs),
            doc_id="doc_key.doc_id",
            n_shingles="n_shingles",
            component_id="least_id",
        )

    def groups_with_links(self, docs: DataFrame) -> DataFrame:
        """Return the output of `groups` plus `n_links`, the number of other rows linked directly, including duplicates.

        Unlike `groups`, this requires an all-pairs comparison of the distinct texts in each near-duplicate cluster.
        """

        def run_steps() -> DataFrame:
            texts = self._distinct_texts(docs)
            digest_counts = summarise(
                project(docs, digest=_digest(_CONTENT)), ["digest"], copies="count(*)"
            )
            copy_counts = checkpoint(
                texts.join(digest_counts, "digest").select("node", "copies")
            )
            link_counts = count_edges_within_groups(
                self._candidates(texts).join(copy_counts, "node"), self._similar_pairs
            )
            return project(
                _join_groups_to_documents(
                    docs,
                    texts,
                    copy_counts.join(link_counts, "node", "left"),
                    "links",
                    "copies",
                ),
                doc_id="doc_key.doc_id",
                n_shingles="n_shingles",
                component_id="least_id",
                n_links="IF(n_shingles = 0, 0, coalesce(links, 0) + copies - 1)",
            )

        return run_checkpointed_steps(docs.sparkSession, run_steps)

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Return the row with the smallest doc_id in each group, with all its columns. Duplicate rows are kept once."""
        keys_to_keep = self._decide(docs).filter("is_kept").select("doc_key").distinct()
        return (
            deduplicate_documents(with_doc_key(docs))
            .join(keys_to_keep, "doc_key", "left_semi")
            .select("document.*")
        )

    def shingles(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes and the number of them per text."""
        words = find_words(texts, _FOLD_TABLE)
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        text_idx, position = ragged_indices(counts)
        return distinct_per_row(
            words.ngrams(self.shingle_words)[
                counts_to_offsets(words.counts)[text_idx] + position
            ],
            counts,
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def _decide(self, docs: DataFrame) -> DataFrame:
        def run_steps() -> DataFrame:
            texts = self._distinct_texts(docs)
            components = find_group_components(
                self._candidates(texts), self._similar_pairs
            )
            return _join_groups_to_documents(docs, texts, component_members(components))

        return run_checkpointed_steps(docs.sparkSession, run_steps)

    def _candidates(self, texts: DataFrame) -> DataFrame:
        candidates = prefiltered_join(
            texts, component_members(self._candidate_groups(texts)), "node"
        )
        load_expr = f"greatest(1, octet_length(content) / 8192) / {self.docs_per_block}"
        return project(
            candidates, "node", "content", group_id="component", load=load_expr
        )

    def _distinct_texts(self, docs: DataFrame) -> DataFrame:
        scheme = PartEnum(self._ratio)

        def add_shingle_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "content"):
                shingles, sizes = self.shingles(batch["content"])
                spare_counts = [
                    scheme.sign(shingles, sizes, next_band).spare
                    for next_band in (False, True)
                ]
                names = [*batch.column_names, "n_shingles", "own_spare", "next_spare"]
                yield pa.record_batch([*batch.columns, sizes, *spare_counts], names)

        distinct = summarise(
            project(docs, "doc_id", content=_CONTENT),
            ["content"],
            least_id="bigint(min(doc_id))",
        )
        schema = "content binary, least_id long, n_shingles long, own_spare long, next_spare long"
        with_stats = distinct.mapInArrow(add_shingle_stats, schema)
        return checkpoint(
            derive(
                with_stats,
                digest=_digest("content"),
                node="monotonically_increasing_id()",
            )
        )

    def _candidate_groups(self, texts: DataFrame) -> DataFrame:
        """Find connected components of nodes that share a signature after pruning. `owner` encodes a (node, band) pair."""
        scheme = PartEnum(self._ratio)

        def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Postings]:
            for batch in slice_batches(batches, "content"):
                shingles, sizes = self.shingles(batch["content"])
                for next_band in (False, True):
                    signatures = scheme.sign(shingles, sizes, next_band)
                    yield signatures.values, (2 * batch["node"].to_numpy() + next_band)[
                        signatures.rows
                    ]

        shingle_count = texts.selectExpr("coalesce(sum(n_shingles), 0)").first()[0]
        postings = checkpoint(
            shared_postings(
                texts.select("node", "content"), emit_postings, shingle_count
            )
        )
        spare_counts = texts.selectExpr(
            "stack(2, 2 * node, own_spare, 2 * node + 1, next_spare) AS (owner, spare)"
        )

        # Any ordering is safe if all owners use it. Most signatures have exactly two owners, so omit those counts.
        frequent = summarise(postings, ["signature"], holders="count(*)").filter(
            "holders > 2"
        )
        rank_expr = "row_number() OVER (PARTITION BY owner ORDER BY holders DESC NULLS LAST, signature)"
        ranked = derive(
            join_dimension(postings, frequent, ["signature"]), from_last=rank_expr
        ).join(spare_counts, "owner")
        prefix_postings = checkpoint(
            project(ranked.filter("from_last > spare"), "signature", node="owner DIV 2")
        )

        buckets = summarise(
            prefix_postings, ["signature"], leader="min(node)", last="max(node)"
        ).filter("leader < last")
        star_edges = join_dimension(
            prefix_postings, buckets, ["signature"], "inner"
        ).filter("node <> leader")
        return connected_components(
            star_edges.select("node", "leader").distinct(), "node", "leader"
        )

    def _similar_pairs(self, rows: pa.Table, tile_offsets: np.ndarray) -> Edges:
        shingles, sizes = self.shingles(rows["content"])
        offsets = counts_to_offsets(sizes)
        ratio = self._ratio
        edges = []
        for start, stop in pairwise(tile_offsets):
            tile_sizes = sizes[start:stop]
            intersection = _intersection_sizes(
                shingles[offsets[start] : offsets[stop]], tile_sizes
            )
            union = tile_sizes[:, None] + tile_sizes - intersection
            edges.append(
                start
                + np.argwhere(
                    np.triu(
                        ratio.denominator * intersection >= ratio.numerator * union, 1
                    )
                )
            )
        return tuple(np.concatenate(edges).T)


def _join_groups_to_documents(
    docs: DataFrame, texts: DataFrame, components: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join each distinct text's group, and the `extra_cols` of `components`, back to the documents with that text."""
    texts = texts.select("node", "digest", "n_shingles", "least_id").join(
        components, "node", "left"
    )
    texts = derive(texts, component="coalesce(component, node)")
    leaders = summarise(
        texts,
        ["component"],
        leader="min(struct(least_id IS NULL AS no_id, least_id, digest))",
    )
    keyed_docs = project(docs, doc_key=DOCUMENT_KEY, digest=_digest(_CONTENT))
    return project(
        join_dimension(
            keyed_docs, join_dimension(texts, leaders, ["component"]), ["digest"]
        ),
        "doc_key",
        "n_shingles",
        *extra_cols,
        least_id="IF(n_shingles = 0, doc_key.doc_id, leader.least_id)",
        is_kept="n_shingles = 0 OR (digest = leader.digest AND doc_key.doc_id <=> leader.least_id)",
    )


def _digest(content_expr: str) -> str:
    return f"unhex(left(sha2({content_expr}, 256), 32))"


def _intersection_sizes(features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise set intersection sizes by multiplying the incidence matrix by its transpose."""
    order = np.argsort(features)
    frequencies = np.diff(run_offsets(features[order]))
    row = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    column, _ = ragged_indices(frequencies[frequencies > 1])
    block_width = max(_MAX_MATRIX_CELLS // len(sizes), 1)
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start, stop in pairwise(run_offsets(column // block_width)):
        incidence = np.zeros(
            (len(sizes), column[stop - 1] - column[start] + 1), np.float32
        )
        incidence[row[start:stop], column[start:stop] - column[start]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
