"""License notice detection using an exact set-similarity join (Chaudhuri et al. 2006; Xiao et al. 2008).

A token is a word bigram. Each text is split into overlapping blocks, so that any span up to the length of the longest
template is fully contained in one block, regardless of line breaks. A block matches a template if its containment (the
fraction of the template's tokens that it contains) is at least the threshold.

A single scan reduces each text to the positions of tokens in the template vocabulary; other tokens cannot contribute to
a match. Tokens are then ranked by ascending corpus frequency. A match must share one of the template's first few tokens
(prefix filter), have enough tokens in total (length filter), and have enough remaining after the shared one (positional
filter). The overlap of the remaining candidates is computed exactly, so every matching block is found.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, lit

from ledgerloom.errors import InvalidRequest
from ledgerloom.llm.arrays import counts_to_offsets, slice_batches
from ledgerloom.llm.documents import run_checkpointed_steps
from ledgerloom.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from ledgerloom.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    find_words,
    build_normalisation_table,
)
from ledgerloom.operators.frames import derive, from_rows, project, summarise
from ledgerloom.session import checkpoint

# Bounds all collected and broadcast data, which has at most one entry per template word.
MAX_TEMPLATE_WORDS = 2_000_000

_FOLD_TABLE = build_normalisation_table(NOT_ALPHANUMERIC)
_POSITIONS_SCHEMA = "array<struct<word: long, item: int>>"


@dataclass(frozen=True)
class LicenseScan:
    """License scanner. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""

    templates: Sequence[LicenseTemplate] = TEMPLATES
    phrases: Mapping[str, str] = field(default_factory=PHRASES.copy)
    threshold: float = 0.8

    def __post_init__(self) -> None:
        sizes = [len(_tokenize(template.text).hashes) for template in self.templates]
        if (
            not 0 < self.threshold <= 1
            or min(sizes, default=0) < 2
            or sum(sizes) > MAX_TEMPLATE_WORDS
        ):
            raise InvalidRequest(
                "a scan needs a threshold in (0, 1] and a bounded list of templates of several words"
            )
        if not all(len(_tokenize(phrase).hashes) for phrase in self.phrases):
            raise InvalidRequest("a phrase needs a word")

    def scan(self, docs: DataFrame) -> DataFrame:
        """Scan documents for license phrases and template matches.

        Returns one row per input row, including duplicates, with `doc_id`, `n_words` and:

        - `phrases`: the zero-based `word` index at which each phrase starts, and its `label`;
        - `matches`: for each matching block and template, the `first_word` and `last_word` of the shared tokens, the
          `template` index, its `label` and `family`, and the `containment`;
        - `labels`: the sorted, distinct labels of the phrases and of each family's best matches.

        `phrases` and `matches` are ordered by position. A null or empty text has no words and no findings.
        """

        def build_findings() -> DataFrame:
            texts = checkpoint(
                derive(self._find_places(docs), row="monotonically_increasing_id()")
            )
            matches = summarise(
                self._matches(texts), ["row"], matches="array_sort(collect_set(found))"
            )
            labels = array(*map(lit, self.phrases.values())).cast("array<string>")
            return project(
                texts.join(matches, "row", "left").withColumn("phrase_labels", labels),
                "doc_id",
                "n_words",
                phrases="transform(phrase_places, it -> struct(it.word AS word, phrase_labels[it.item] AS label))",
                matches="coalesce(matches, array())",
            )

        has_better_match = "exists(matches, other -> other.family = it.family AND other.containment > it.containment)"
        best_matches = (
            f"filter(matches, it -> it.containment = 1 OR NOT {has_better_match})"
        )
        labels = f"array_sort(array_union(phrases.label, {best_matches}.label))"
        return derive(
            run_checkpointed_steps(docs.sparkSession, build_findings), labels=labels
        )

    def _vocabulary(self) -> tuple[np.ndarray, list[list[int]]]:
        """Return the vocabulary of template token hashes, and each template's tokens as indices into it."""
        tokens = [
            np.unique(_tokenize(template.text).ngrams(2)[:-1])
            for template in self.templates
        ]
        vocabulary = np.unique(np.concatenate(tokens))
        return vocabulary, [
            np.searchsorted(vocabulary, hashes).tolist() for hashes in tokens
        ]

    def _find_places(self, docs: DataFrame) -> DataFrame:
        vocabulary = pa.array(self._vocabulary()[0])
        phrases = [_tokenize(phrase).hashes for phrase in self.phrases]

        def find_positions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text"):
                words = find_words(batch["text"], _FOLD_TABLE)
                token_ids = (
                    pc.index_in(words.ngrams(2), vocabulary).fill_null(-1).to_numpy()
                )
                positions = np.flatnonzero(token_ids >= 0)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_words": words.counts,
                        "token_places": _group_positions_by_text(
                            words, positions, token_ids[positions]
                        ),
                        "phrase_places": _group_positions_by_text(
                            words, *_find_phrases(words, phrases)
                        ),
                    }
                )

        schema = f"doc_id long, n_words long, token_places {_POSITIONS_SCHEMA}, phrase_places {_POSITIONS_SCHEMA}"
        return project(docs, "text", doc_id="bigint(doc_id)").mapInArrow(
            find_positions, schema
        )

    def _matches(self, texts: DataFrame) -> DataFrame:
        positions = texts.selectExpr("row", "inline(token_places)")
        ranks, prefixes = self._index(positions)
        stride = max(
            len(_tokenize(template.text).hashes) for template in self.templates
        )
        block_tokens = project(
            positions.join(broadcast(ranks), "item"),
            "*",
            block=f"explode(sequence(greatest(word DIV {stride} - 1, 0), word DIV {stride}))",
        )
        blocks = summarise(
            block_tokens, ["row", "block"], places="collect_list(struct(word, token))"
        )
        blocks = derive(blocks, tokens="array_sort(array_distinct(places.token))")
        probes = blocks.selectExpr("*", "posexplode(tokens) AS (position, token)")
        candidates = probes.join(broadcast(prefixes), "token").filter(
            "size(tokens) >= needed AND size(tokens) - position >= needed"
        )
        verified = derive(
            candidates, shared="size(array_intersect(tokens, template_tokens))"
        ).filter("shared >= needed")
        return project(
            derive(
                verified,
                words="filter(places, it -> array_contains(template_tokens, it.token)).word",
            ),
            "row",
            found="""struct(array_min(words) AS first_word, array_max(words) + 1 AS last_word, template, label, family,
                            shared / size(template_tokens) AS containment)""",
        )

    def _index(self, positions: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each vocabulary `item`'s frequency rank (`token`, rarest first) and the template prefix index."""
        vocabulary, template_items = self._vocabulary()
        frequency = dict(summarise(positions, ["item"], frequency="count(*)").collect())
        items_by_frequency = sorted(
            range(len(vocabulary)), key=lambda item: frequency.get(item, 0)
        )
        rank = {item: token for token, item in enumerate(items_by_frequency)}
        templates = [
            (
                index,
                label,
                family,
                sorted(map(rank.get, items)),
                max(math.ceil(self.threshold * len(items) - 1e-9), 1),
            )
            for index, ((label, family, _), items) in enumerate(
                zip(self.templates, template_items, strict=True)
            )
        ]
        schema = "template int, label string, family string, template_tokens array<int>, needed int"
        prefix = (
            "explode(slice(template_tokens, 1, size(template_tokens) - needed + 1))"
        )
        prefixes = project(
            from_rows(positions.sparkSession, templates, schema), "*", token=prefix
        )
        return (
            from_rows(positions.sparkSession, rank.items(), "item int, token int"),
            prefixes,
        )


def _tokenize(text: str) -> Words:
    return find_words(pa.array([text]), _FOLD_TABLE)


def _find_phrases(
    words: Words, phrases: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted start positions and phrase indices of all phrase matches. Matches never span two texts."""
    text_ends = np.cumsum(words.counts)
    matches = [np.empty(0, np.int64)]
    for phrase_index, phrase in enumerate(phrases):
        starts = np.flatnonzero(words.hashes == phrase[0])
        starts = starts[
            starts + len(phrase)
            <= text_ends[np.searchsorted(text_ends, starts, "right")]
        ]
        is_match = (
            words.hashes[starts[:, None] + np.arange(len(phrase))] == phrase
        ).all(axis=1)
        matches.append(starts[is_match] * len(phrases) + phrase_index)
    return np.divmod(np.sort(np.concatenate(matches)), max(len(phrases), 1))


def _group_positions_by_text(
    words: Words, positions: np.ndarray, items: np.ndarray
) -> pa.Array:
    """Group sorted batch-level word positions into one list per text, relative to the start of that text."""
    text_starts = counts_to_offsets(words.counts)
    offsets = np.searchsorted(positions, text_starts)
    relative_positions = positions - np.repeat(text_starts[:-1], np.diff(offsets))
    entries = pa.StructArray.from_arrays(
        [relative_positions, items.astype(np.int32)], ["word", "item"]
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)
