"""Detect credentials in a corpus with regex patterns, plus a conditional random field (CRF) for those they miss.

The CRF assigns each token a BIO tag (beginning, inside or outside of a secret). Its features are the shapes of the
token and its neighbours, the neighbouring words and the file type. Scanning is a single pass with no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aspectflow.cluster import share
from aspectflow.llm.crf import BEGIN, INSIDE, OUTSIDE, LinearChainCRF, fit_crf
from aspectflow.llm.frames import deduplicate_by_id, select_texts
from aspectflow.llm.hashing import slice_batches
from aspectflow.llm.secret_examples import Span, inject_secret_or_decoy
from aspectflow.llm.secret_features import N_FEATURES, features, tokenize

# Maps each kind to a regex whose first group captures the secret, and the minimum length of that group.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
FINDING_KINDS = (*PATTERNS, "tagged")

# (kind, start, end)
Finding = tuple[str, int, int]

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_FINDINGS_SCHEMA = pa.schema({"doc_id": pa.int64(), "spans": pa.list_(_SPAN_TYPE)})


def scan_secrets(
    docs: DataFrame, tagger: LinearChainCRF, whole_matches: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``), sorted by start, then ``FINDING_KINDS`` order.

    Offsets are in code points, and the end is exclusive. Spans from different patterns may overlap. A tagger span is
    included unless a regex span contains it. Null text has no spans. Rows with a null id are dropped, and duplicate
    ids are scanned once.

    An assignment's span covers only its value. With ``whole_matches`` it starts at the name, such as ``token``.
    """
    # The model size is fixed at N_FEATURES rows, regardless of the training set size.
    tagger_broadcast = share(docs.sparkSession.sparkContext, tagger)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            spans = pa.array(
                _find_secret_spans(
                    batch["text"], tagger_broadcast.value, whole_matches
                ),
                pa.list_(_SPAN_TYPE),
            )
            yield pa.record_batch([batch["doc_id"], spans], schema=_FINDINGS_SCHEMA)

    return select_texts(docs).mapInArrow(
        scan_batches, from_arrow_schema(_FINDINGS_SCHEMA)
    )


def redact_secrets(
    docs: DataFrame, tagger: LinearChainCRF, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace the spans that ``scan_secrets`` detects with ``mask``, merging overlaps. Null text stays null."""
    tagger_broadcast = share(docs.sparkSession.sparkContext, tagger)

    def mask_spans(text: str, spans: list[Finding]) -> str:
        segments, max_end = [], 0
        for _, start, end in spans:
            if start > max_end or not segments:
                segments.append(text[max_end:start])
            max_end = max(max_end, end)
        return mask.join([*segments, text[max_end:]])

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        text_batches = (
            batch["text"]
            for batch in slice_batches([pa.record_batch({"text": texts.fill_null("")})])
        )
        redacted_texts = [
            text
            for batch in text_batches
            for text in map(
                mask_spans,
                batch.to_pylist(),
                _find_secret_spans(batch, tagger_broadcast.value),
            )
        ]
        return pa.array(redacted_texts, texts.type, mask=texts.is_null())

    return deduplicate_by_id(docs).withColumn("text", redact("text"))


def fit_tagger(
    examples: Sequence[tuple[str, list[Span]]],
    penalty: float = 0.5,
    iterations: int = 60,
) -> LinearChainCRF:
    """Fit the tagger on texts labelled with secret spans. Overlapping spans are merged."""
    tokens = tokenize(pa.array([text for text, _ in examples], pa.string()))
    is_secret = np.zeros(len(tokens.data), bool)
    for (text, spans), offset in zip(examples, tokens.bounds):
        for start, end in spans:
            is_secret[
                offset + len(text[:start].encode()) : offset + len(text[:end].encode())
            ] = True
    is_tagged = np.logical_or.reduceat(is_secret, tokens.starts)
    tags = np.where(
        is_tagged, np.where(is_secret[tokens.starts - 1], INSIDE, BEGIN), OUTSIDE
    )
    is_text_token = ~tokens.is_gap
    sequence_offsets = np.searchsorted(tokens.starts[is_text_token], tokens.bounds)
    return fit_crf(
        np.stack(list(features(tokens)))[:, is_text_token],
        tags[is_text_token],
        sequence_offsets,
        N_FEATURES,
        penalty,
        iterations,
    )


def fit_tagger_to_corpus(
    docs: DataFrame, n_examples: int = 3_000, excerpt_chars: int = 120
) -> LinearChainCRF:
    """Fit a tagger on ``n_examples`` unlabelled excerpts of at most ``excerpt_chars``, regardless of corpus size.

    Synthetic secrets and decoys are injected into the excerpts, and regex matches are also labelled as secrets.
    Sampling is hash-based, so the same corpus gives the same tagger. An empty corpus trains on synthetic data only.
    """
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    start = (
        F.pmod(F.hash("doc_id"), F.greatest(F.length("text") - excerpt_chars, F.lit(1)))
        + 1
    )
    sampled_docs = docs.where(
        (sample_key < 2 * n_examples / max(docs.count(), 1)) & F.col("text").isNotNull()
    )
    excerpts = sampled_docs.select(
        sample_key.alias("lot"),
        F.substring("text", start, F.lit(excerpt_chars)).alias("excerpt"),
    )
    sample = [
        row.excerpt
        for row in excerpts.orderBy("lot", "excerpt").limit(n_examples).collect()
    ] or [""]

    rng = Random(0)
    examples = [
        inject_secret_or_decoy(sample[index % len(sample)], rng)
        for index in range(n_examples)
    ]
    regex_findings = _find_regex_spans(pa.array([text for text, _ in examples]))
    return fit_tagger(
        [
            (text, spans + [finding[1:] for finding in findings])
            for (text, spans), findings in zip(examples, regex_findings)
        ]
    )


def _find_secret_spans(
    texts: pa.Array, tagger: LinearChainCRF, whole_matches: bool = False
) -> list[list[Finding]]:
    return list(
        map(
            _merge_findings,
            _find_regex_spans(texts, whole_matches),
            _find_tagger_spans(texts, tagger),
        )
    )


def _find_regex_spans(
    texts: pa.Array, whole_matches: bool = False
) -> list[list[Finding]]:
    group = 0 if whole_matches else 1
    findings: list[list[Finding]] = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in PATTERNS.items():
        # Prefilter with Arrow's regex matcher, which is much faster than Python's but does not return match offsets.
        for index in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[index].as_py(), re.ASCII)
            findings[index] += [
                (kind, *match.span(group))
                for match in matches
                if len(match[1]) >= min_length
            ]
    return findings


def _find_tagger_spans(texts: pa.Array, tagger: LinearChainCRF) -> list[list[Span]]:
    tokens = tokenize(texts)
    scores = tagger.scores(features(tokens))
    scores[tokens.is_gap] = -np.inf
    tags = tagger.decode(scores)
    is_continuation = (tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE)
    starts = tokens.starts[(tags != OUTSIDE) & ~is_continuation]
    ends = tokens.ends[(tags != OUTSIDE) & ~np.roll(is_continuation, -1)]

    utf8_continuation_offsets = np.flatnonzero(
        np.frombuffer(tokens.data, np.uint8) >> 6 == 0b10
    )
    text_indices = np.searchsorted(tokens.bounds, starts, side="right") - 1
    byte_offsets = np.stack([tokens.bounds[text_indices], starts, ends])
    text_starts, starts, ends = byte_offsets - np.searchsorted(
        utf8_continuation_offsets, byte_offsets
    )
    spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
    for text_index, start, end in zip(
        text_indices, (starts - text_starts).tolist(), (ends - text_starts).tolist()
    ):
        spans_by_text[text_index].append((start, end))
    return spans_by_text


def _merge_findings(matched: list[Finding], tagged: list[Span]) -> list[Finding]:
    spans, max_end = [], 0
    for kind, start, end in sorted(
        [*matched, *(("tagged", *span) for span in tagged)], key=lambda span: span[1]
    ):
        if kind != "tagged" or end > max_end:
            spans.append((kind, start, end))
            max_end = max(max_end, end)
    return spans
