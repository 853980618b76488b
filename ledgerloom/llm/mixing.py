"""Weighted source mixing by systematic sampling (Madow 1949), using only DataFrame operations.

A document's expected number of copies is its source's target divided by the source's size. A prefix sum of these
expectations, shifted by one random offset, assigns each document an interval, and the document is sampled once per
integer in that interval. Its copy count is therefore its expectation rounded up or down. Documents are sorted by size,
which keeps the word count sampled from a source within one document's size of the target.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.errors import InvalidRequest
from ledgerloom.llm.documents import (
    with_doc_key,
    run_checkpointed_steps,
    deduplicate_documents,
)
from ledgerloom.llm.prefix_sums import with_exclusive_prefix_sum
from ledgerloom.operators.frames import derive, from_rows, project, summarise
from ledgerloom.operators.joins import join_dimension
from ledgerloom.session import checkpoint

_WORD_COUNT_EXPR = r"bigint(coalesce(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0))"
_DOC_KEY_EXPR = "struct(bigint(doc_id) AS doc_id, xxhash64(text, source IS NULL, source) AS text_hash)"

# Fixed-point scale for expected copy counts, so their sums are exact regardless of partitioning.
_WEIGHT_SCALE = 10**12


@dataclass(frozen=True)
class SourceMix:
    """Specifies how much to sample from each `source`. A document's size is its word count, or 0 for null text.

    `weights` is either a mapping from source to weight, where unlisted sources get 0, or a sequence assigned cyclically
    to the sources in code point order. Null is a separate source and sorts last. The overall target is `total` times
    the corpus size. Each source is capped at `max_epochs` times its own size, and any shortfall is redistributed to the
    others. A source with no words has a target of 0. Every row counts as a document, including duplicates.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < 1e9 for value in (*weights, self.total, self.max_epochs)
        ):
            raise InvalidRequest(
                "a mix needs weights, and its figures must lie from 0 to a billion"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan: each row's `doc_id`, `source`, `size`, `source_size`, `target` and `copies`."""
        return self._plan(docs).select(
            "doc_key.doc_id", "origin.source", "size", "source_size", "target", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows with all their columns, each repeated according to the plan."""
        copy_counts = summarise(
            self._plan(docs).filter("copies > 0"), ["doc_key"], copies="sum(copies)"
        )
        sampled_docs = deduplicate_documents(with_doc_key(docs, _DOC_KEY_EXPR)).join(
            copy_counts, "doc_key"
        )
        return project(
            sampled_docs, "document", copy="explode(sequence(1L, copies))"
        ).select("document.*")

    def _plan(self, docs: DataFrame) -> DataFrame:
        def build_plan() -> DataFrame:
            doc_sizes = checkpoint(
                project(
                    docs,
                    doc_key=_DOC_KEY_EXPR,
                    origin="struct(string(source) AS source)",
                    size=_WORD_COUNT_EXPR,
                )
            )
            sources = self._with_targets(
                summarise(doc_sizes, ["origin"], source_size="sum(size)")
            )
            expected_expr = f"CAST(coalesce(try_divide(target, source_size), 0) * {_WEIGHT_SCALE} AS decimal(22, 0))"
            expectations = derive(
                join_dimension(doc_sizes, sources, ["origin"]),
                expected=expected_expr,
                turn="xxhash64(doc_key)",
            )
            prefix_sums = with_exclusive_prefix_sum(
                expectations, ["origin"], ["size", "turn"], "expected", "before"
            )
            start_expr = (
                f"before + pmod(xxhash64(origin, {int(self.seed)}), {_WEIGHT_SCALE})"
            )
            return derive(
                prefix_sums,
                copies=f"({start_expr} + expected) DIV {_WEIGHT_SCALE} - ({start_expr}) DIV {_WEIGHT_SCALE}",
            )

        return run_checkpointed_steps(docs.sparkSession, build_plan)

    def _with_targets(self, sources: DataFrame) -> DataFrame:
        """Compute targets by water-filling: raise words per unit weight until uncapped sources cover the shortfall."""
        cap_expr = f"IF(weight > 0, source_size * {float(self.max_epochs)!r}D, 0)"
        sources = checkpoint(derive(self._with_weights(sources), most=cap_expr))
        level = 0.0
        while True:
            is_capped = f"weight * {level!r}D >= most"
            totals = summarise(
                sources,
                wanted=f"sum(source_size) * {float(self.total)!r}D",
                given=f"sum(IF({is_capped} AND weight > 0, source_size, 0)) * {float(self.max_epochs)!r}D",
                open_weight=f"double(sum(IF({is_capped}, 0, CAST(weight AS decimal(28, 18)))))",
            ).first()
            next_level = (
                (totals.wanted - totals.given) / totals.open_weight
                if totals.open_weight
                else level
            )
            if next_level <= level:
                return project(
                    sources,
                    "origin",
                    "source_size",
                    target=f"least(weight * {level!r}D, most)",
                )
            level = next_level

    def _with_weights(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            weight_lookup = from_rows(
                sources.sparkSession,
                self.weights.items(),
                "source string, weight double",
            )
            weighted = sources.join(
                project(weight_lookup, "weight", origin="struct(source)"),
                "origin",
                "left",
            )
            return derive(weighted, weight="coalesce(weight, 0)")
        with_null_flag = derive(sources, is_null="origin.source IS NULL")
        numbered = with_exclusive_prefix_sum(
            with_null_flag, [], ["is_null", "origin"], "1L", "place"
        )
        weight_literals = ", ".join(f"{float(weight)!r}D" for weight in self.weights)
        return project(
            numbered,
            "origin",
            "source_size",
            weight=f"array({weight_literals})[int(place % {len(self.weights)})]",
        )
