"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with token-combination signatures.

1. Compute the document frequency of every shingle. Keep each document's shared shingles (those that occur in other
   documents too) in ascending order of frequency, and prune documents with too few to reach the threshold.
2. Group documents with the same size and the same shared shingles into *equivalence classes* (``twin_key``). Members
   of a class have the same matches, so only one representative is processed, however many duplicates there are.
3. Group similar representatives into *blocks* of bounded size, and index the blocks by their signatures.
4. Compare each pair of blocks that share a signature once. A task verifies the candidate pairs with a matrix product
   and returns one row per document, so a large cluster of near-duplicates is spread over many tasks and its pairs are
   never written out.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aspectflow.llm import counting
from aspectflow.llm.components import find_connected_components
from aspectflow.llm.frames import (
    delete_stored_tables,
    store,
    select_texts,
    exclude_documents,
)
from aspectflow.llm.hashing import hash_ngrams, hash_words
from aspectflow.llm.signatures import prefix_signatures

# A document with more shared shingles than this counts proportionally more towards the block size.
_SHINGLES_PER_PLACE = 1_024
_MAX_MATRIX_CELLS = 2**22

_INT64_LIST_TYPE = pa.list_(pa.int64())
_PACKED_SETS_TYPE = pa.struct({"lengths": _INT64_LIST_TYPE, "members": pa.binary()})
_BLOCK_TYPE = pa.struct(
    {
        "ids": _INT64_LIST_TYPE,
        "twins": _INT64_LIST_TYPE,
        "sizes": _INT64_LIST_TYPE,
        "shingles": _PACKED_SETS_TYPE,
        "signatures": _PACKED_SETS_TYPE,
    }
)
_BLOCK_SCHEMA = pa.schema(
    {"block": pa.int64(), "content": _BLOCK_TYPE, "signatures": _INT64_LIST_TYPE}
)
_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "n_shared": pa.int64(),
        "twin_key": pa.binary(),
        "min_hash": pa.int64(),
        "shared": pa.binary(),
        "arity_counts": _INT64_LIST_TYPE,
    }
)


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    frequency_classes: Sequence[int] = (32, 1_024),
    block_size: int = 512,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Match all documents whose shingle sets have a Jaccard similarity of at least ``threshold`` (inclusive).

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``n_links``
    (the number of matching documents).

    Words are separated by ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle yields one shingle. A
    null text, or one without words, has no shingles and no matches. Rows with a null id are dropped, and the rest are
    deduplicated by id.

    The other arguments affect only performance. A shingle is indexed individually if it occurs in at most
    ``frequency_classes[0]`` documents, in pairs up to ``frequency_classes[1]``, and so on. ``block_size`` is the target
    number of documents per block.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    profiles = store(
        _build_profiles(
            select_texts(docs),
            shingle_words,
            min_similarity,
            frequency_classes,
            batch_bytes,
        ),
        "shingle-sets",
    )
    candidates = profiles.where(F.col("twin_key").isNotNull())
    representatives = store(_deduplicate_profiles(candidates), "twins")
    blocks = store(
        _build_blocks(
            representatives, min_similarity, len(frequency_classes) + 1, block_size
        ),
        "blocks",
    )
    verified = store(
        _verify_candidates(_find_candidate_block_pairs(blocks), min_similarity),
        "verified",
    )

    resolved = candidates.join(
        store(
            _resolve_components(representatives, verified, min_similarity), "twin-links"
        ),
        "twin_key",
        "left",
    )
    delete_stored_tables(representatives, blocks, verified)
    all_docs = resolved.unionByName(
        profiles.where(F.col("twin_key").isNull()), allowMissingColumns=True
    )
    component = F.coalesce("component_id", "doc_id").alias("component_id")
    return all_docs.select(
        "doc_id", "n_shingles", component, F.zeroifnull("n_links").alias("n_links")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each connected component found by ``jaccard_join``."""
    return exclude_documents(
        docs,
        jaccard_join(docs, shingle_words, threshold).where("component_id != doc_id"),
    )


def _is_similar[T: (Column, np.ndarray)](
    overlap: T, size_sum: T, min_similarity: Fraction
) -> T:
    return (
        overlap * min_similarity.denominator
        >= (size_sum - overlap) * min_similarity.numerator
    )


def _build_shingle_sets(
    rows: pa.RecordBatch, shingle_words: int
) -> counting.HashedBatch:
    """Return the documents' concatenated shingle sets and the size of each set."""
    words, offsets = hash_words(rows["text"])
    *_, shingles = hash_ngrams(words, offsets, shingle_words)
    keep_mask = np.zeros(len(shingles), bool)
    for start, end in pairwise(offsets.tolist()):
        if start < end:
            first = min(start + shingle_words, end) - 1
            shingles[first:end].sort()
            keep_mask[first] = True
            keep_mask[first + 1 : end] = (
                shingles[first + 1 : end] != shingles[first : end - 1]
            )
    keep_indices = np.flatnonzero(keep_mask)
    return counting.HashedBatch(
        shingles[keep_indices], np.diff(keep_indices.searchsorted(offsets))
    )


def _build_profiles(
    texts: DataFrame,
    shingle_words: int,
    min_similarity: Fraction,
    frequency_classes: Sequence[int],
    batch_bytes: int | None,
) -> DataFrame:
    """Build one shingle profile per document. Documents that cannot match have only their id and size populated."""
    hash_fn = partial(_build_shingle_sets, shingle_words=shingle_words)

    def profile_shared_shingles(shingles: np.ndarray, frequencies: np.ndarray) -> dict:
        n_shared = np.count_nonzero(frequencies > 1)
        if (
            n_shared == 0
            or n_shared * min_similarity.denominator
            < len(shingles) * min_similarity.numerator
        ):
            return {}
        rarest_first = frequencies.argsort(kind="stable")[-n_shared:]
        shared = shingles[rarest_first]
        frequencies = frequencies[rarest_first]
        # Exclude rare edits and boilerplate from the blocking key, or a large cluster would split into many small blocks.
        median = frequencies[n_shared // 2]
        is_near_median = (2 * frequencies > median) & (frequencies < 2 * median)
        return {
            "n_shared": n_shared,
            "twin_key": xxhash.xxh3_128_digest(shared, seed=len(shingles)),
            "min_hash": shared[is_near_median].view(np.int64).min(),
            "shared": shared.tobytes(),
            "arity_counts": np.bincount(
                np.searchsorted(frequency_classes, frequencies) + 1
            ),
        }

    def profile_batch(
        rows: pa.RecordBatch, sets: counting.HashedBatch, counts: np.ndarray
    ) -> pa.RecordBatch:
        profiles = [
            {
                "doc_id": doc_id,
                "n_shingles": end - start,
                **profile_shared_shingles(sets.hashes[start:end], counts[start:end]),
            }
            for doc_id, (start, end) in zip(
                rows["doc_id"].to_pylist(),
                pairwise([0, *sets.layout.cumsum().tolist()]),
            )
        ]
        return pa.RecordBatch.from_pylist(profiles, _PROFILE_SCHEMA)

    batches, shards = counting.assign_batches(texts, batch_bytes)
    exploded = counting.explode_keys(batches, hash_fn, shards)
    joined = counting.join_counts(
        exploded, counting.build_count_table(exploded, min_count=2)
    )
    return counting.map_with_counts(
        batches, hash_fn, joined, shards, profile_batch, _PROFILE_SCHEMA
    )


def _deduplicate_profiles(profiles: DataFrame) -> DataFrame:
    first_values = [
        F.first(name).alias(name)
        for name in profiles.columns
        if name not in ("doc_id", "twin_key")
    ]
    return profiles.groupBy("twin_key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("twins"), *first_values
    )


def _build_blocks(
    representatives: DataFrame,
    min_similarity: Fraction,
    max_arity: int,
    block_size: int,
) -> DataFrame:
    """Group documents into blocks by MinHash, which near-duplicates tend to share, and salt the skewed keys."""

    def pack_block(block: int, members: list[dict]) -> dict:
        shingles = [np.frombuffer(member["shared"], np.uint64) for member in members]
        signatures = []
        for member, tokens in zip(members, shingles):
            arities = np.repeat(
                np.arange(len(member["arity_counts"])), member["arity_counts"]
            )
            doc_signatures = prefix_signatures(
                tokens.tolist(),
                arities.tolist(),
                member["n_shingles"],
                min_similarity,
                max_arity,
            )
            signatures.append(np.array(sorted(doc_signatures), np.uint64))
        content = {
            "ids": [member["doc_id"] for member in members],
            "twins": [member["twins"] for member in members],
            "sizes": [member["n_shingles"] for member in members],
            "shingles": _pack_sets(shingles),
            "signatures": _pack_sets(signatures),
        }
        return {
            "block": block,
            "content": content,
            "signatures": np.unique(np.concatenate(signatures)).view(np.int64),
        }

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [pack_block(**row) for row in _iter_rows(batch)], _BLOCK_SCHEMA
            )

    weighted_count = F.sum(
        F.greatest(F.col("n_shared") / _SHINGLES_PER_PLACE, F.lit(1.0))
    )
    skewed_keys = (
        representatives.groupBy("min_hash")
        .agg(F.ceil(weighted_count / block_size).alias("pieces"))
        .where("pieces > 1")
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.coalesce("pieces", F.lit(1)))
    members = F.collect_list(
        F.struct("doc_id", "twins", "n_shingles", "shared", "arity_counts")
    )
    salted = representatives.join(store(skewed_keys, "crowded"), "min_hash", "left")
    grouped = salted.groupBy(F.xxhash64("min_hash", salt).alias("block")).agg(
        members.alias("members")
    )
    return grouped.mapInArrow(pack_partition, from_arrow_schema(_BLOCK_SCHEMA))


def _find_candidate_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return the contents of each pair of blocks that share a signature. ``other`` is null for a self-pair."""
    index = blocks.select(F.explode("signatures").alias("signature"), "block")
    signature_matches = index.join(
        index.toDF("signature", "other_block"), "signature"
    ).where("block < other_block")
    pairs = store(
        signature_matches.select("block", "other_block").distinct(), "block-pairs"
    )
    contents = blocks.select("block", "content")
    # Use sort-merge joins, since a table of blocks can be far larger in memory than on disk.
    cross_pairs = pairs.join(contents.hint("merge"), "block")
    cross_pairs = cross_pairs.join(
        contents.toDF("other_block", "other").hint("merge"), "other_block"
    )
    self_pairs = contents.where(F.size("content.ids") > 1).select("content")
    return cross_pairs.select("content", "other").unionByName(
        self_pairs, allowMissingColumns=True
    )


def _verify_candidates(block_pairs: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return the match count and the smallest reachable id of each matched document within each block pair.

    A match with a representative counts once for every member of its equivalence class.
    """

    def verify_block_pair(content: dict, other: dict | None) -> Iterator[np.ndarray]:
        left, right = content, other or content
        matches = _find_similar_pairs(left, right, min_similarity)
        adjacency = matches.copy()
        if other is None:
            np.fill_diagonal(matches, False)
            np.fill_diagonal(adjacency, True)
        left_roots, right_roots = _propagate_min_ids(
            np.array(left["ids"]), np.array(right["ids"]), adjacency
        )
        yield np.stack([left["ids"], matches @ np.array(right["twins"]), left_roots])
        if other is not None:
            yield np.stack(
                [right["ids"], np.array(left["twins"]) @ matches, right_roots]
            )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = np.hstack(
                [side for row in _iter_rows(batch) for side in verify_block_pair(**row)]
            )
            yield pa.record_batch(
                list(results[:, results[1] > 0]), ["doc_id", "n_links", "root"]
            )

    return block_pairs.mapInArrow(
        verify_partition, "doc_id long, n_links long, root long"
    )


def _find_similar_pairs(
    left: dict, right: dict, min_similarity: Fraction
) -> np.ndarray:
    """Return a boolean matrix of the document pairs from two blocks that share a signature and meet the threshold."""
    matches = (
        _intersection_sizes(
            _unpack_sets(left["signatures"]), _unpack_sets(right["signatures"])
        )
        > 0
    )
    rows = np.flatnonzero(matches.any(axis=1))
    columns = np.flatnonzero(matches.any(axis=0))
    left_sets = _unpack_sets(left["shingles"])
    right_sets = _unpack_sets(right["shingles"])
    overlap = _intersection_sizes(
        [left_sets[row] for row in rows], [right_sets[column] for column in columns]
    )
    size_sum = np.add.outer(
        np.take(left["sizes"], rows), np.take(right["sizes"], columns)
    )
    matches[np.ix_(rows, columns)] &= _is_similar(overlap, size_sum, min_similarity)
    return matches


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying membership matrices, in chunks to bound memory use."""
    sets = left + right
    order, run_lengths = counting.argsort_with_run_lengths(np.concatenate(sets))
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order][
        np.repeat(run_lengths > 1, run_lengths)
    ]
    run_lengths = run_lengths[run_lengths > 1]
    element_indices = np.repeat(np.arange(len(run_lengths)), run_lengths)
    chunk_size = _MAX_MATRIX_CELLS // len(sets)
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(run_lengths), chunk_size):
        chunk = slice(*np.searchsorted(element_indices, [start, start + chunk_size]))
        matrix = np.zeros(
            (len(sets), min(chunk_size, len(run_lengths) - start)), np.float32
        )
        matrix[set_indices[chunk], element_indices[chunk] - start] = 1
        overlap += (matrix[: len(left)] @ matrix[len(left) :].T).astype(np.int64)
    return overlap


def _propagate_min_ids(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate minimum ids along the edges between two blocks until convergence."""
    while True:
        new_left = np.minimum(
            left, np.where(adjacency, right, left[:, None]).min(axis=1)
        )
        new_right = np.minimum(
            right, np.where(adjacency, new_left[:, None], right).min(axis=0)
        )
        if np.array_equal(new_left, left) and np.array_equal(new_right, right):
            return left, right
        left, right = new_left, new_right


def _resolve_components(
    representatives: DataFrame, verified: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return the component id and match count of each ``twin_key`` with at least one match.

    Documents in the same equivalence class do not necessarily match each other.
    """
    roots = find_connected_components(
        verified.select("doc_id", "root")
    ).withColumnRenamed("node", "doc_id")
    inter_class_counts = verified.groupBy("doc_id").agg(
        F.sum("n_links").alias("outward")
    )
    intra_class_count = F.when(
        _is_similar(F.col("n_shared"), 2 * F.col("n_shingles"), min_similarity),
        F.col("twins") - 1,
    )
    n_links = (F.zeroifnull(intra_class_count) + F.zeroifnull("outward")).alias(
        "n_links"
    )
    joined = representatives.join(inter_class_counts, "doc_id", "left").join(
        roots, "doc_id", "left"
    )
    return joined.select(
        "twin_key", F.coalesce("root", "doc_id").alias("component_id"), n_links
    ).where("n_links > 0")


def _pack_sets(sets: list[np.ndarray]) -> dict:
    """Compress the sets into one buffer, so near-duplicates take little more space than a single copy."""
    return {
        "lengths": list(map(len, sets)),
        "members": zstandard.compress(np.concatenate(sets).tobytes()),
    }


def _unpack_sets(packed: dict) -> list[np.ndarray]:
    members = np.frombuffer(zstandard.decompress(packed["members"]), np.uint64)
    return np.split(members, np.cumsum(packed["lengths"])[:-1])


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    return (row.as_py() for row in batch.to_struct_array())
