"""Find benchmark text in a training corpus using a positional inverted index.

The index is partitioned by document and sorted by term within each file, so the posting list of a frequent term is
spread over all files. It is built once and can be reused for any benchmark. A phrase query starts from its rarest
term: each posting list is shifted back by the term's offset in the phrase and intersected with the remaining
candidate start positions.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased, stored as 64-bit hashes.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aspectflow.cluster import broadcast_if_small, fits_broadcast
from aspectflow.llm.frames import (
    delete_stored_tables,
    let,
    store,
    select_texts,
    exclude_documents,
)

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_OCCURRENCE_COLUMNS = ["phrase", "length", "doc_id", "start"]


def build_inverted_index(docs: DataFrame) -> DataFrame:
    """Build and store the postings (``term``, ``doc_id``, ``position``) of a corpus.

    Null texts produce no postings. Rows with a null id are dropped, and duplicate ids are indexed once.
    """
    words = select_texts(docs).select(
        "doc_id", F.posexplode(_split_words(F.col("text"))).alias("position", "word")
    )
    postings = words.select(F.xxhash64("word").alias("term"), "doc_id", "position")
    return store(postings.sortWithinPartitions("term"), "postings")


def find_matches(
    index: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Find every occurrence in the indexed corpus of a window from the benchmark items (``item_id``, ``text``).

    A window is ``window_words`` consecutive words. A shorter item is one window, and a null or wordless one has none.
    Each word may be up to ``slop`` positions from its expected position relative to the window's rarest word, which
    matches text with an inserted word or two transposed words.

    Returns ``doc_id``, the ``start`` and ``length`` in words, the distinct non-null ``item_ids`` that contain the
    window, and the largest ``shift`` of any word, which is 0 for an exact match.
    """
    if window_words < 1 or slop < 0:
        raise ValueError("window_words must be at least 1, and slop at least 0")
    phrases = store(_extract_phrases(benchmark, window_words), "phrases")
    ranked_terms = store(_rank_terms_by_rarity(index, phrases), "phrase-terms")
    # Every table selected from the ranked terms is smaller, so one broadcast size check covers them all.
    ranked_terms = broadcast_if_small(ranked_terms)

    start = (F.col("position") - F.col("offset")).alias("start")
    anchors = index.join(ranked_terms.filter("rank = 0"), "term")
    candidates = store(
        anchors.select("phrase", "length", "doc_id", start, F.lit(0).alias("shift")),
        "starts",
    )
    # The second-rarest term removes nearly all false positives, so the longer posting lists are read only for the
    # remaining documents.
    for ranks in filter(None, (range(1, min(2, window_words)), range(2, window_words))):
        candidates = store(
            _intersect_postings(candidates, index, ranked_terms, ranks, slop), "starts"
        )
    matches = candidates.join(phrases.select("phrase", "item_ids"), "phrase")
    return matches.select("doc_id", "start", "length", "item_ids", "shift")


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, ``n_hit`` (words covered by exact matches) and two sorted arrays.

    ``item_ids`` holds the items that match exactly, as strings, and ``near_item_ids`` those that match only with slop.
    """
    index = build_inverted_index(docs)
    matches = find_matches(index, benchmark, window_words, slop)
    word_counts = store(
        index.groupBy("doc_id").agg(F.count("*").alias("n_words")), "word-counts"
    )
    delete_stored_tables(index)
    joined = docs.select(F.col("doc_id").cast("long")).dropna().distinct()
    for metrics in (
        word_counts,
        _count_matched_words(matches.filter("shift = 0")),
        _collect_matched_items(matches),
    ):
        joined = joined.join(metrics, "doc_id", "left")
    count_columns = [F.zeroifnull(name).alias(name) for name in ("n_words", "n_hit")]
    array_columns = [
        F.coalesce(name, F.array()).alias(name)
        for name in ("item_ids", "near_item_ids")
    ]
    return joined.select("doc_id", *count_columns, *array_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the documents in which ``find_matches`` finds benchmark text."""
    index = build_inverted_index(docs)
    matches = find_matches(index, benchmark, window_words, slop)
    delete_stored_tables(index)
    return exclude_documents(docs, matches.select("doc_id").distinct())


def _split_words(text: Column) -> Column:
    normalised = F.translate(
        text, ascii_uppercase + _SEPARATORS, ascii_lowercase + " " * len(_SEPARATORS)
    )
    return F.array_remove(F.split(normalised, " "), "")


def _extract_phrases(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct windows, so that text shared by many items, such as a template, is looked up once."""

    def sliding_windows(terms: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(terms) - window_words + 1, F.lit(1))
        )
        return F.transform(starts, lambda start: F.slice(terms, start, window_words))

    terms = F.transform(_split_words(F.col("text")), lambda word: F.xxhash64(word))
    windows = benchmark.select(
        "item_id", F.explode(let(terms, sliding_windows)).alias("terms")
    ).filter(F.size("terms") > 0)
    phrases = windows.groupBy("terms").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return phrases.withColumn("phrase", F.xxhash64("terms"))


def _rank_terms_by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Rank each phrase's terms by corpus frequency. Phrases with an unindexed term cannot match and are dropped."""
    terms = phrases.select(
        "phrase",
        F.size("terms").alias("length"),
        F.posexplode("terms").alias("offset", "term"),
    )
    query_terms = terms.select("term").distinct()
    # If the terms are too large to broadcast, count the whole index: that shuffles one row per term and file instead
    # of one per posting.
    postings = (
        index.join(F.broadcast(query_terms), "term", "semi")
        if fits_broadcast(terms)
        else index
    )
    sorted_terms = F.sort_array(
        F.collect_list(F.struct("count", "offset", "term"))
    ).alias("steps")
    phrase_terms = (
        terms.join(postings.groupBy("term").count(), "term")
        .groupBy("phrase", "length")
        .agg(sorted_terms)
    )
    ranked = phrase_terms.filter("size(steps) = length").select(
        "*", F.posexplode("steps").alias("rank", "step")
    )
    return ranked.select("phrase", "length", "rank", "step.offset", "step.term")


def _intersect_postings(
    candidates: DataFrame, index: DataFrame, terms: DataFrame, ranks: range, slop: int
) -> DataFrame:
    """Keep the candidates where every term with a rank in ``ranks`` is within ``slop`` of its expected position."""
    query_terms = terms.filter(F.col("rank").between(ranks[0], ranks[-1])).select(
        "phrase", "offset", "term"
    )
    postings = index.join(query_terms.select("term"), "term", "semi")
    if ranks[0] > 1:
        candidate_doc_ids = store(candidates.select("doc_id").distinct(), "suspects")
        postings = postings.join(
            broadcast_if_small(candidate_doc_ids), "doc_id", "semi"
        )

    def to_bucket(position: Column) -> Column:
        """Bucket positions for the range join, so a word repeated across a long document joins only nearby probes."""
        return F.floor(position / (16 * slop + 1))

    expected_position = F.col("start") + F.col("offset")
    buckets = F.explode(
        F.sequence(
            to_bucket(expected_position - slop), to_bucket(expected_position + slop)
        )
    )
    probes = candidates.join(query_terms, "phrase").withColumn("stretch", buckets)
    joined = probes.join(
        postings.withColumn("stretch", to_bucket(F.col("position"))),
        ["doc_id", "term", "stretch"],
    )
    shift = F.greatest("shift", F.abs(F.col("position") - expected_position))
    nearest = (
        joined.filter(shift <= slop)
        .groupBy(*_OCCURRENCE_COLUMNS, "offset")
        .agg(F.min(shift).alias("shift"))
    )
    hit_counts = nearest.groupBy(*_OCCURRENCE_COLUMNS).agg(
        F.max("shift").alias("shift"), F.count("*").alias("n_met")
    )
    matched = hit_counts.filter(
        F.col("n_met") == F.least("length", F.lit(ranks.stop)) - ranks.start
    ).drop("n_met")
    return matched.unionByName(candidates.filter(F.col("length") <= ranks.start))


def _count_matched_words(matches: DataFrame) -> DataFrame:
    """Count the words covered by each document's matches, without double-counting overlaps."""
    end = F.col("start") + F.col("length")
    preceding = (
        Window.partitionBy("doc_id")
        .orderBy("start", "length")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_words = F.greatest(
        end - F.greatest("start", F.max(end).over(preceding)), F.lit(0)
    )
    return (
        matches.select("doc_id", n_new_words.alias("added"))
        .groupBy("doc_id")
        .agg(F.sum("added").alias("n_hit"))
    )


def _collect_matched_items(matches: DataFrame) -> DataFrame:
    items = matches.select(
        "doc_id",
        "shift",
        F.explode(F.col("item_ids").cast("array<string>")).alias("item_id"),
    )
    item_matches = items.groupBy("doc_id", "item_id").agg(
        (F.min("shift") == 0).alias("is_exact")
    )

    def collect_ids(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("item_id"))))

    exact_ids = collect_ids(F.col("is_exact"))
    near_ids = collect_ids(~F.col("is_exact"))
    return item_matches.groupBy("doc_id").agg(
        exact_ids.alias("item_ids"), near_ids.alias("near_item_ids")
    )
