"""Fuzzy line deduplication using SimHash (Charikar 2002; Manku et al. 2007) and MinHash sketches of character n-grams.

Texts are split on line feeds. Each line is normalised by lower-casing it, replacing every digit with 0 and keeping only
its words. Lines that are equal after normalisation are exact duplicates. Two distinct lines are linked if their edit
similarity reaches the threshold. Edit similarity is computed for two kinds of candidate pairs:

- lines whose sketches share a block (LSH band) and are within the match radius. The blocks and radius are derived from
  the threshold, see `line_sketches`;
- lines whose 512-bit word SimHashes share one of 48 blocks and differ in at most a quarter of their bits. Each 64-bit
  lane is split into quarters, and any two of those form a block. By the pigeonhole principle, SimHashes within a
  Hamming distance of 23 always share a block.

In each connected component, the occurrence with the smallest doc_id and line number is kept.

Changing one word of a short line flips far more than 23 bits. Each lane therefore excludes a quarter of the words from
its vote, by position in four lanes and by hash in the other four. Substituting a word then leaves one of the first four
lanes unchanged, and inserting or deleting a word leaves one of the other four unchanged.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.errors import InvalidRequest
from ledgerloom.llm.arrays import (
    from_binary,
    matrix_to_binary,
    mix64,
    counts_to_offsets,
    row_sums,
    run_offsets,
    slice_batches,
    ragged_indices,
    to_binary,
)
from ledgerloom.llm.documents import (
    DOCUMENT_KEY,
    VALID_UTF8_TEXT,
    prefiltered_join,
    with_doc_key,
    run_checkpointed_steps,
)
from ledgerloom.llm.edits import (
    are_similar_fast_path,
    may_be_similar,
    are_similar_batch,
)
from ledgerloom.llm.line_sketches import (
    LENGTH_CLASSES,
    MAX_LENGTH_CLASS_GAP,
    LineSketcher,
)
from ledgerloom.llm.postings import Postings, posting_lists
from ledgerloom.llm.tiles import (
    NodePayloads,
    Edges,
    component_members,
    link_components,
    find_edges_pairwise,
    find_group_components,
    find_tile_edges,
    passing_all,
)
from ledgerloom.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    find_words,
    build_normalisation_table,
)
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.frames import derive, project, summarise, union_all
from ledgerloom.operators.joins import join_dimension
from ledgerloom.session import RollingCheckpoint, checkpoint, checkpoint_result

SIMHASH_BITS = 512
SIMHASH_BLOCKS = 48
MAX_HAMMING_DISTANCE = SIMHASH_BITS // 4

_BLOCK_MASKS = [
    np.uint64(0xFFFF << 16 * i | 0xFFFF << 16 * j) for i, j in combinations(range(4), 2)
]
_FOLD_TABLE = build_normalisation_table(NOT_ALPHANUMERIC, fold_digits=True)

# Builds the result for a `document` from its `kept_lines`. Each transform of a one-element array is just a let binding.
# As columns, these values would be inlined into a caller's filter, and the text would be split again for every line.
_DEDUP_RESULT_EXPR = r"""
    transform(array(IF(document.text <> '', split(document.text, '\n'), array())), lines ->
    transform(array(transform(lines, (line, number) -> number)), numbers ->
    transform(array(filter(array_except(numbers, coalesce(kept_lines, array())),
                           number -> lines[number] RLIKE r'[0-9A-Za-z[^\x00-\x7F]]')), removed ->
        struct(IF(size(removed) = 0, document.text,
                  array_join(transform(array_except(numbers, removed), number -> lines[number]), '\n')) AS text,
               size(lines) AS n_lines,
               removed AS removed_lines))[0])[0])[0]"""

# Votes are summed in eight one-byte counters packed into a uint64. A byte holds at most this many words of weight 3.
_WORDS_PER_RUN = 85
_EVEN_BITS = np.uint64(0x5555555555555555)
_LOW_PAIRS = np.uint64(0x0303030303030303)

# A lane excludes words only if the rest have at least this total weight. Below it, unrelated lines would collide.
_QUORUM = 8

# The postings for all blocks are several times the size of the corpus, so they are shuffled in multiple passes.
_BLOCKS_PER_PASS = 32

# The per-bucket copies of each line are also shuffled in passes. Each pass moves this fraction of the total fingerprint
# size, subject to a minimum that justifies the overhead of a pass.
_SHARE_PER_PASS = 0.6
MIN_PASS_BYTES = 256 * 2**20

# A posting's owner packs the line's node id into this many low bits, with its length class in the bits above.
_NODE_BITS = 56
_OWNER_NODE_EXPR = f"owner & {2**_NODE_BITS - 1}"

# This bit is set in sketch block hashes and cleared in SimHash block hashes, so SimHash buckets sort first.
_SKETCH_BIT = np.uint64(2**31)

# Fingerprinting is fastest on small batches of text, and edit distance on large batches of pairs.
_FINGERPRINT_SLICE_BYTES = 2**18
_VERIFY_SLICE_BYTES = 2**22

# Lines within this SimHash distance are nearly always similar, so the edit distance lower bound is not worth computing.
_NEAR_DUPLICATE_BITS = SIMHASH_BITS // 6


class Fingerprints(NamedTuple):
    """The indices of the lines that contain words, with their 128-bit digests and SimHashes as uint64 rows."""

    worded: np.ndarray
    digests: np.ndarray
    simhashes: np.ndarray


def dedup_lines(
    docs: DataFrame, min_similarity: float = 0.8, lines_per_block: int = 256
) -> DataFrame:
    """Remove every exact or near duplicate of an earlier line, both within and across documents.

    Returns one row per input row: `document`, a struct of that row with its `text` rewritten, `n_lines`, and
    `removed_lines`, the zero-based line numbers removed. `lines_per_block` caps how many lines a task compares at once.

    Lines without a letter, digit or non-ASCII character are always kept. Null and empty texts are unchanged and have no
    lines. Null ids sort first, and texts that share an id are ordered by their hash. Rows with the same id and text
    are treated as one document and all get the same result.
    """
    if not 0 < min_similarity <= 1:
        raise InvalidRequest("min_similarity must be above 0 and at most 1")
    kept_lines = run_checkpointed_steps(
        docs.sparkSession,
        lambda: _select_lines_to_keep(docs, min_similarity, lines_per_block),
    )
    results = derive(
        join_dimension(with_doc_key(docs), kept_lines, ["doc_key"]),
        outcome=_DEDUP_RESULT_EXPR,
    )
    deduped_doc = col("document").withField("text", col("outcome.text"))
    return results.select(
        deduped_doc.alias("document"), "outcome.n_lines", "outcome.removed_lines"
    )


def normalise_lines(lines: pa.Array | pa.ChunkedArray) -> list[str]:
    lowercased, offsets = from_binary(pc.utf8_lower(lines))
    normalised = np.frombuffer(lowercased.tobytes().translate(_FOLD_TABLE), np.uint8)
    is_space = normalised == ord(" ")
    extra_spaces = np.flatnonzero(is_space[:-1] & is_space[1:])
    collapsed = to_binary(
        np.delete(normalised, extra_spaces),
        offsets - np.searchsorted(extra_spaces, offsets),
    )
    return (
        pc.ascii_trim(collapsed.view(pa.string()), " ")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def compute_fingerprints(lines: pa.Array) -> Fingerprints:
    words = find_words(pc.utf8_lower(lines), _FOLD_TABLE)
    nonempty_rows = np.flatnonzero(words.counts)
    words = words._replace(counts=words.counts[nonempty_rows])
    line_indices, positions = ragged_indices(words.counts)
    salted_hashes = mix64(words.hashes, positions)
    digests = np.column_stack(
        [
            row_sums(salted_hashes, words.counts),
            row_sums(mix64(salted_hashes), words.counts),
        ]
    )
    return Fingerprints(
        nonempty_rows, digests, _compute_simhashes(words, line_indices, positions)
    )


def simhashes_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return whether each pair of SimHashes shares a block and is within `MAX_HAMMING_DISTANCE`."""
    diff_bits = left ^ right
    is_match = _popcount(diff_bits) <= MAX_HAMMING_DISTANCE
    equal_quarters = (diff_bits[is_match].view(np.uint16) == 0).view(np.uint32)
    is_match[is_match] = (np.bitwise_count(equal_quarters) >= 2).any(axis=1)
    return is_match


def _select_lines_to_keep(
    docs: DataFrame, min_similarity: float, lines_per_block: int
) -> DataFrame:
    """Return, for each `doc_key`, the numbers of the lines that are the first occurrence in their duplicate cluster."""
    texts = project(docs, doc_key=DOCUMENT_KEY, text=VALID_UTF8_TEXT)
    sketcher = LineSketcher(min_similarity)
    lines_checkpoint = RollingCheckpoint()
    lines = lines_checkpoint.advance(_build_line_nodes(texts, sketcher))
    line_count = lines.count()
    fingerprint_bytes = SIMHASH_BITS // 8 + 2 * sketcher.width
    pass_bytes = max(
        int(_SHARE_PER_PASS * line_count * fingerprint_bytes), MIN_PASS_BYTES
    )

    # Narrow the corpus to small candidate groups using fingerprints alone, then fetch the text of only those lines.
    buckets = checkpoint_result(
        docs.sparkSession, lambda: _build_lsh_buckets(lines, line_count, sketcher)
    )
    candidate_groups = _candidate_groups(
        buckets, lines, sketcher, lines_per_block, pass_bytes
    )
    candidates = checkpoint(
        prefiltered_join(lines, component_members(candidate_groups), "node")
    )
    lines = lines_checkpoint.advance(lines.drop("prints"))

    candidate_lines = _join_candidate_content(candidates, texts)
    members = derive(
        candidate_lines,
        load=f"greatest(1, octet_length(content) / 8192) / {lines_per_block}",
    )
    link_by_bucket = partial(
        _link_by_bucket, buckets=buckets, sketcher=sketcher, pass_bytes=pass_bytes
    )
    find_similar = partial(_link_similar_lines, sketcher=sketcher)
    clusters = component_members(
        find_group_components(
            members, find_similar, link_by_bucket, _VERIFY_SLICE_BYTES
        )
    )

    clustered_lines = clusters.join(
        candidates.select("node", "doc_key", "line"), "node"
    )
    representatives = summarise(
        clustered_lines, ["component"], first="min(struct(doc_key, line))"
    ).select("first.*")
    kept_lines = (
        lines.join(clusters, "node", "left_anti")
        .select("doc_key", "line")
        .unionByName(representatives)
    )
    # Spark sorts by primitive columns much faster than by a struct.
    per_doc = summarise(
        kept_lines.select("doc_key.*", "line"),
        ["text_hash", "doc_id"],
        kept_lines="collect_list(line)",
    )
    return project(per_doc, "kept_lines", doc_key="struct(doc_id, text_hash)")


def _build_line_nodes(texts: DataFrame, sketcher: LineSketcher) -> DataFrame:
    """Build one `node` per distinct normalised line, with the `doc_key` and `line` of its first occurrence.

    `prints` holds the SimHash followed by the sketch. Consecutive nodes share a length class, so the class adds almost
    nothing to the size of their postings.
    """
    schema = "doc_id long, text_hash long, line int, digest binary, prints binary, length_class long"
    occurrences = texts.select("doc_key.*", "text").mapInArrow(
        partial(_iter_line_occurrences, sketcher=sketcher), schema
    )
    deduped = summarise(
        occurrences,
        ["digest"],
        first="min(struct(doc_id, text_hash, line, prints, length_class))",
    )
    return project(
        deduped.select("first.*").sortWithinPartitions("length_class"),
        "line",
        "prints",
        doc_key="struct(doc_id, text_hash)",
        node="monotonically_increasing_id()",
    )


def _build_lsh_buckets(
    lines: DataFrame, line_count: int, sketcher: LineSketcher
) -> DataFrame:
    """Group lines that share a block into LSH buckets.

    Returns one row per bucket and `node`, with the bucket's `group_id`, minimum node (`least`) and size (`members`).
    The leading bits of an id are the low 32 bits of the block hash. A line is in at most one bucket per block.

    Near duplicates share many buckets, so only the first of any buckets with identical members is kept. The larger the
    corpus, the more small buckets result from chance collisions. A line is dropped from a bucket if it is too long or
    too short to be similar to any other member.
    """
    num_passes = -(
        -(SIMHASH_BLOCKS + max(len(scale.blocks) for scale in sketcher.scales))
        // _BLOCKS_PER_PASS
    )
    fingerprints = lines.select("node", "prints")
    num_postings = _BLOCKS_PER_PASS * line_count
    emitters = [
        partial(
            _emit_block_postings, sketcher=sketcher, part=slice(i, None, num_passes)
        )
        for i in range(num_passes)
    ]
    pass_results = (
        posting_lists(
            fingerprints, emit, num_postings, _has_length_compatible_candidate
        )
        for emit in emitters
    )
    combined = union_all(
        [checkpoint(postings, partition_by="is_whole") for postings in pass_results]
    )
    postings = derive(
        combined,
        group_id=f"shiftleft(signature % {2**32}, 31) + shiftright(signature, 32)",
    )
    return _expand_small_buckets(postings.filter("is_whole")).unionByName(
        _expand_large_buckets(postings.filter("NOT is_whole"))
    )


def _has_length_compatible_candidate(
    owners: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """For each line in a small bucket, return whether another member is within `MAX_LENGTH_CLASS_GAP` classes of it."""
    classes = owners >> _NODE_BITS
    ends = np.repeat(offsets[1:], np.diff(offsets))
    has_candidate = np.zeros(len(owners), bool)
    left = np.arange(len(owners))
    for gap in range(1, np.diff(offsets).max()):
        left = left[left + gap < ends[left]]
        compatible = left[
            (classes[left] - classes[left + gap] + MAX_LENGTH_CLASS_GAP)
            % LENGTH_CLASSES
            <= 2 * MAX_LENGTH_CLASS_GAP
        ]
        has_candidate[compatible] = has_candidate[compatible + gap] = True
    return has_candidate


def _expand_small_buckets(postings: DataFrame) -> DataFrame:
    """Deduplicate small buckets (the vast majority) while each is a single row, then explode to one row per node."""
    deduped = summarise(
        postings, ["sort_array(owners) AS owners"], group_id="min(group_id)"
    )
    node_lists = project(
        deduped, "group_id", nodes=f"transform(owners, owner -> {_OWNER_NODE_EXPR})"
    )
    with_stats = derive(
        node_lists, least="array_min(nodes)", members="bigint(size(nodes))"
    )
    return project(
        with_stats, "group_id", "least", "members", node="explode_outer(nodes)"
    )


def _expand_large_buckets(postings: DataFrame) -> DataFrame:
    """Explode, deduplicate and length-filter large buckets, which arrive in chunks and may not fit one row or task."""
    owners = project(postings, "group_id", owner="explode(owners)")
    buckets = project(
        owners,
        "group_id",
        node=_OWNER_NODE_EXPR,
        length_class=f"int(shiftright(owner, {_NODE_BITS}))",
    )
    bucket_stats = summarise(
        buckets,
        ["group_id"],
        least="min(node)",
        members="count(*)",
        nodes="bit_xor(xxhash64(node))",
        classes="bit_or(shiftleft(1L, length_class))",
    )
    shifts = [
        shift % LENGTH_CLASSES
        for shift in range(-MAX_LENGTH_CLASS_GAP, MAX_LENGTH_CLASS_GAP + 1)
        if shift
    ]
    neighbour_mask = " | ".join(
        f"(classes << {shift}) | (classes >>> {LENGTH_CLASSES - shift})"
        for shift in shifts
    )
    keep_mask = f"IF(bit_count(classes) < members, -1L, classes & ({neighbour_mask}))"
    nonempty_buckets = derive(bucket_stats, staying=keep_mask).filter("staying <> 0")
    deduped = summarise(
        nonempty_buckets,
        ["least", "members", "nodes", "staying"],
        group_id="min(group_id)",
    )
    joined = join_dimension(buckets, deduped.drop("nodes"), ["group_id"], "inner")
    return joined.filter("getbit(staying, length_class) = 1").select(
        "group_id", "least", "members", "node"
    )


def _candidate_groups(
    buckets: DataFrame,
    lines: DataFrame,
    sketcher: LineSketcher,
    lines_per_block: int,
    pass_bytes: int,
) -> DataFrame:
    """Compute connected components that group all lines sharing a bucket and having similar fingerprints.

    Most chance collisions occur in sketch buckets. A line that appears only in those has no SimHash match to find, so
    only its truncated sketch is shuffled. Truncated sketches match whenever the full sketches do.

    A bucket larger than `lines_per_block` is merged into one component without comparison. Nearly all its lines match
    some other line, so a large cluster is compared once, by text, instead of once for each of its buckets.
    """
    fits_in_block = f"members <= {lines_per_block}"
    node_buckets = summarise(
        buckets.filter(fits_in_block),
        ["node"],
        places="collect_list(struct(least AS home, group_id AS tile))",
        form=f"int(min(group_id) < {_SKETCH_BIT << 31})",
    )
    members = project(node_buckets, "places", component="node", node="2 * node + form")
    truncated_sketch = (
        f"substring(prints, {SIMHASH_BITS // 8 + 1}, {sketcher.outline_bytes})"
    )
    variants = lines.selectExpr(
        "node", f"posexplode(array({truncated_sketch}, prints)) AS (form, content)"
    )
    payloads = NodePayloads(
        project(
            variants, "content", node="2 * node + form", size="octet_length(content)"
        ),
        pass_bytes,
    )
    match_edges = find_tile_edges(
        members, partial(_link_similar_fingerprints, sketcher=sketcher), payloads
    )
    oversized_bucket_edges = project(
        buckets.filter(f"NOT {fits_in_block}"), "node", component="least"
    ).distinct()
    return connected_components(
        match_edges.unionByName(oversized_bucket_edges), "node", "component"
    )


def _join_candidate_content(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each candidate's `group_id`, `node`, `prints` and `content` without shuffling the rest of its document."""
    join_key = "CAST(struct(doc_key.doc_id, doc_key.text_hash, line) AS struct<doc_id: long, text_hash: long, line: int>)"
    lines = texts.selectExpr(
        "doc_key", "posexplode(split(text, '\n')) AS (line, content)"
    )
    keyed_candidates = project(
        candidates, "node", "prints", group_id="component", place=join_key
    )
    joined = prefiltered_join(
        project(lines, "content", place=join_key), keyed_candidates, "place"
    )
    return joined.dropDuplicates(["place"]).drop("place")


def _link_by_bucket(
    lines: DataFrame, buckets: DataFrame, sketcher: LineSketcher, pass_bytes: int
) -> DataFrame:
    """Compare only lines that share a block, since false positives chain unrelated lines into ever larger groups.

    Lines with a common passage fill dozens of nearly identical buckets, so buckets are grouped by their minimum node.
    """
    bucket_members = prefiltered_join(
        buckets, lines.select("node", "component", "load"), "node"
    )
    keys = ["node", "least AS group_id", "component", "load"]
    members = checkpoint(
        summarise(bucket_members, keys, bucket_ids="collect_list(group_id)")
    )
    payloads = project(
        lines,
        "node",
        "prints",
        "content",
        size="octet_length(content) + octet_length(prints)",
    )
    find_similar = partial(_link_similar_lines, sketcher=sketcher, in_buckets=True)
    return link_components(
        members, find_similar, NodePayloads(payloads, pass_bytes, _VERIFY_SLICE_BYTES)
    )


def _iter_line_occurrences(
    batches: Iterator[pa.RecordBatch], sketcher: LineSketcher
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _FINGERPRINT_SLICE_BYTES):
        lines = pc.split_pattern(batch["text"], "\n")
        doc_indices, line_numbers = ragged_indices(
            pc.list_value_length(lines).to_numpy()
        )
        nonempty_rows, digests, simhashes = compute_fingerprints(lines.flatten())
        sketches = sketcher.sketch(normalise_lines(lines.flatten().take(nonempty_rows)))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices[nonempty_rows]),
                "text_hash": batch["text_hash"].take(doc_indices[nonempty_rows]),
                "line": line_numbers[nonempty_rows].astype(np.int32),
                "digest": matrix_to_binary(digests),
                "prints": matrix_to_binary(
                    np.hstack([simhashes.view(np.uint8), sketcher.to_bytes(sketches)])
                ),
                "length_class": sketcher.length_classes(sketches),
            }
        )


def _compute_simhashes(
    words: Words, line_indices: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Compute each line's SimHash from its distinct words, per lane. Short words are common and get lower weights."""
    weights = np.minimum((words.lengths + 2) // 3, 3).astype(np.uint64)
    quarter = (4 * positions // words.counts[line_indices]).astype(np.uint64)
    entries = np.sort(
        line_indices.astype(np.uint64) << 34
        | words.hashes >> 34 << 4
        | weights << 2
        | quarter
    )
    word_offsets = run_offsets(entries >> 2)
    first = entries[word_offsets[:-1]]
    last = entries[word_offsets[1:] - 1]
    features = first >> 4 & 2**30 - 1
    weights = first >> 2 & 3
    counts = np.bincount((first >> 34).astype(np.int64), minlength=len(words.counts))

    quarter_ids = np.arange(4, dtype=np.uint8)[:, None]
    position_masks = (first == last) & (first.astype(np.uint8) & 3 == quarter_ids)
    hash_masks = features.astype(np.uint8) & 3 == quarter_ids
    lanes = []
    starts = counts_to_offsets(counts)[:-1]
    compute_majority = _majority_vote(counts)
    for salt, excluded in enumerate([*position_masks, *hash_masks]):
        has_quorum = np.add.reduceat(weights * ~excluded, starts) >= _QUORUM
        lanes.append(
            compute_majority(
                mix64(features, salt),
                weights * ~(excluded & np.repeat(has_quorum, counts)),
            )
        )
    return np.hstack(lanes)


def _majority_vote(
    counts: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes the weighted bitwise majority of each line's word hashes, as a uint64 column."""
    run_counts = -(-counts // _WORDS_PER_RUN)
    line_starts = counts_to_offsets(counts)[:-1]
    line_of_run, run_indices = ragged_indices(run_counts)
    starts = line_starts[line_of_run] + run_indices * _WORDS_PER_RUN
    first_runs = counts_to_offsets(run_counts)[:-1]
    long_lines = np.flatnonzero(run_counts > 1)
    long_runs = np.flatnonzero(run_counts[line_of_run] > 1)
    long_starts = counts_to_offsets(run_counts[long_lines])[:-1]

    def compute_majority(bits: np.ndarray, weights: np.ndarray) -> np.ndarray:
        packed_votes = np.empty((len(starts), 8), np.uint64)
        buffer = np.empty_like(bits)
        for parity in (0, 1):
            # A weight fits in two bits, so one multiplication weights every other bit.
            weighted = (bits >> parity & _EVEN_BITS) * weights
            for shift in range(parity, 8, 2):
                np.add.reduceat(
                    np.bitwise_and(weighted, _LOW_PAIRS, out=buffer),
                    starts,
                    out=packed_votes[:, shift],
                )
                weighted >>= 2
        votes = packed_votes.view(np.uint8)
        half_weight = np.add.reduceat(weights, line_starts)[:, None] // 2
        is_set = votes.take(first_runs, axis=0) > half_weight.astype(np.uint8)
        is_set[long_lines] = (
            np.add.reduceat(votes[long_runs], long_starts, dtype=np.uint32)
            > half_weight[long_lines]
        )
        return np.packbits(is_set).view(np.uint64)[:, None]

    return compute_majority


def _popcount(simhashes: np.ndarray) -> np.ndarray:
    return sum(np.bitwise_count(simhashes).T, np.uint16(0))


def _decode_fingerprints(
    column: pa.Array | pa.ChunkedArray, sketcher: LineSketcher
) -> tuple[np.ndarray, np.ndarray]:
    encoded = from_binary(column)[0].reshape(-1, SIMHASH_BITS // 8 + 2 * sketcher.width)
    return encoded[:, : SIMHASH_BITS // 8].copy().view(np.uint64), sketcher.from_bytes(
        encoded[:, SIMHASH_BITS // 8 :]
    )


def _block_hashes(
    simhashes: np.ndarray,
    sketches: np.ndarray,
    sketcher: LineSketcher,
    part: slice = slice(None),
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the SimHash block hashes, then the sketch block hashes, in the format of `LineSketcher.blocks`."""
    block_ids = np.arange(SIMHASH_BLOCKS)[part]
    masks, lanes = np.divmod(block_ids, SIMHASH_BITS // 64)
    blocks = simhashes.take(lanes, axis=1) & np.take(_BLOCK_MASKS, masks)
    yield np.arange(len(simhashes)), mix64(blocks, block_ids) & ~_SKETCH_BIT
    for rows, hashes in sketcher.blocks(sketches, part):
        yield rows, hashes | _SKETCH_BIT


def _emit_block_postings(
    batches: Iterator[pa.RecordBatch], sketcher: LineSketcher, part: slice
) -> Iterator[Postings]:
    for batch in slice_batches(batches, "prints"):
        simhashes, sketches = _decode_fingerprints(batch["prints"], sketcher)
        owners = (
            sketcher.length_classes(sketches) << _NODE_BITS | batch["node"].to_numpy()
        )
        for rows, hashes in _block_hashes(simhashes, sketches, sketcher, part):
            yield hashes.ravel(), np.repeat(owners[rows], hashes.shape[1])


def _build_first_bucket_filters(
    members: pa.Table, sketcher: LineSketcher
) -> list[Callable[..., np.ndarray]]:
    """Build filters that accept a pair only in the group containing its first shared bucket, so it is verified once.

    Most pairs share no bucket in their group, which a bitmask of buckets detects much faster.
    """
    bucket_ids = members["bucket_ids"].combine_chunks()
    row = ragged_indices(pc.list_value_length(bucket_ids).to_numpy())[0]
    low_bits = bucket_ids.flatten().to_numpy() >> 31
    group_keys = np.sort(row << 32 | low_bits)
    bucket_bits = np.zeros(len(members), np.int64)
    np.bitwise_or.at(
        bucket_bits, row, 1 << np.unique(low_bits, return_inverse=True)[1] % 64
    )
    tables = []
    for rows, hashes in _block_hashes(
        *_decode_fingerprints(members["prints"], sketcher), sketcher
    ):
        if len(rows):
            row_map = np.full(len(members), -1)
            row_map[rows] = np.arange(len(rows))
            tables.append((row_map, hashes.view(np.int64), hashes.astype(np.uint16)))

    def may_share_bucket(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return bucket_bits[left] & bucket_bits[right] != 0

    def is_first_bucket_in_group(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        first_bucket = np.full(len(left), 2**32)
        for row_map, hashes, short_hashes in tables:
            pairs = np.flatnonzero((row_map[left] >= 0) & (row_map[right] >= 0))
            left_rows, right_rows = row_map[left[pairs]], row_map[right[pairs]]
            hits = np.flatnonzero(
                short_hashes.take(left_rows, axis=0)
                == short_hashes.take(right_rows, axis=0)
            )
            pair, width = hits // hashes.shape[1], hashes.shape[1]
            left_hash, right_hash = (
                hashes.take(hits + (side[pair] - pair) * width)
                for side in (left_rows, right_rows)
            )
            np.minimum.at(
                first_bucket,
                pairs[pair],
                np.where(left_hash == right_hash, left_hash & 0xFFFFFFFF, 2**32),
            )
        keys = left << 32 | first_bucket
        return (first_bucket < 2**32) & (
            group_keys.take(np.searchsorted(group_keys, keys), mode="clip") == keys
        )

    return [may_share_bucket, is_first_bucket_in_group]


def _build_candidate_filter(
    fingerprints: pa.ChunkedArray, sketcher: LineSketcher
) -> Callable[..., np.ndarray]:
    simhashes, sketches = _decode_fingerprints(fingerprints, sketcher)
    sketches_match = sketcher.closeness_test(sketches)

    def are_candidates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = sketches_match(left, right)
        misses = np.flatnonzero(~is_match)
        is_match[misses] = simhashes_match(
            simhashes.take(left[misses], axis=0), simhashes.take(right[misses], axis=0)
        )
        return is_match

    return are_candidates


def _link_similar_fingerprints(
    rows: pa.Table, offsets: np.ndarray, sketcher: LineSketcher
) -> Edges:
    """Link matching rows, comparing full fingerprints if both rows have them and truncated sketches otherwise."""
    data, starts = from_binary(rows["content"])
    is_full = np.diff(starts) > sketcher.outline_bytes
    truncated_sketches = sliding_window_view(data, sketcher.outline_bytes)[
        starts[:-1] + is_full * (SIMHASH_BITS // 8)
    ]
    truncated_sketches_match = sketcher.closeness_test(
        sketcher.from_bytes(truncated_sketches)
    )
    are_candidates = _build_candidate_filter(rows["content"].filter(is_full), sketcher)
    row_map = np.cumsum(is_full) - 1

    def may_be_candidates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        both_full = is_full[left] & is_full[right]
        is_match = np.empty(len(left), bool)
        is_match[both_full] = are_candidates(
            row_map[left[both_full]], row_map[right[both_full]]
        )
        is_match[~both_full] = truncated_sketches_match(
            left[~both_full], right[~both_full]
        )
        return is_match

    return find_edges_pairwise(rows, offsets, partial(passing_all, [may_be_candidates]))


def _link_similar_lines(
    rows: pa.Table,
    offsets: np.ndarray,
    sketcher: LineSketcher,
    in_buckets: bool = False,
) -> Edges:
    simhashes, sketches = _decode_fingerprints(rows["prints"], sketcher)
    filters = [
        sketcher.length_test(sketches),
        *(_build_first_bucket_filters(rows, sketcher) if in_buckets else []),
        _build_candidate_filter(rows["prints"], sketcher),
    ]
    lines = normalise_lines(rows["content"])
    components = rows["component"].to_pylist()
    parents: dict[int, int] = {}

    def find_root(row: int) -> int:
        while components[row] in parents:
            components[row] = parents[components[row]]
        return components[row]

    def are_disconnected(i: int, j: int) -> bool:
        return find_root(i) != find_root(j)

    def link_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_linked = passing_all(filters, left, right)
        left, right = left[is_linked], right[is_linked]
        is_match = _popcount(simhashes[left] ^ simhashes[right]) <= _NEAR_DUPLICATE_BITS
        is_match[~is_match] = may_be_similar(
            lines, left[~is_match], right[~is_match], sketcher.min_similarity
        )
        pairs = np.column_stack([left, right])[is_match]
        for i, j in pairs.tolist():
            if are_disconnected(i, j) and are_similar_fast_path(
                lines[i], lines[j], sketcher.min_similarity
            ):
                parents[find_root(j)] = find_root(i)
        unresolved = pairs[np.fromiter(starmap(are_disconnected, pairs.tolist()), bool)]
        for i, j in unresolved[
            are_similar_batch(lines, *unresolved.T, sketcher.min_similarity)
        ].tolist():
            if are_disconnected(i, j):
                parents[find_root(j)] = find_root(i)
        is_match[is_match] = ~np.fromiter(
            starmap(are_disconnected, pairs.tolist()), bool
        )
        is_linked[is_linked] = is_match
        return is_linked

    return find_edges_pairwise(rows, offsets, link_pairs)
