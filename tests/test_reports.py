"""Tests for report settings, edge cases and reports whose expected results cannot be expressed in SQL."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from aspectflow.cluster import create_local_dataframe
from aspectflow.operators import estimates
from aspectflow.operators.sequences import with_previous_end
from aspectflow.operators.themes import discover_complaint_themes
from aspectflow.plans import complaints, monitoring
from aspectflow.schema import ASPECTS
from tests.support import assert_same_rows, records, rows, read_records, table


def test_with_previous_end_crosses_block_boundaries(spark):
    positions = sorted(random.Random(0).sample(range(-3_000, 3_000), 150))
    points_df = create_local_dataframe(
        spark, [(position, position) for position in positions], "position int, end int"
    )
    lagged_df = with_previous_end(
        points_df, "position", [F.shiftright("position", bits) for bits in (5, 9)]
    )
    assert_same_rows(lagged_df, zip(positions[1:], positions))


def test_stored_sketches_estimate_distinct_counts_for_any_date_range(
    spark, data_dir, tmp_path
):
    texts_by_day = defaultdict(list)
    for row in read_records(data_dir, "scored_reviews"):
        if row["processed_at"]:
            texts_by_day[row["processed_at"].date()].append(row["review"])

    def assert_estimates_match(estimates_df, start_date):
        texts_by_period = {
            str(day): day_texts
            for day, day_texts in texts_by_day.items()
            if day >= start_date
        }
        texts_by_period["all"] = [
            text for day_texts in texts_by_period.values() for text in day_texts
        ]
        assert {row[0]: row[1:] for row in rows(estimates_df)} == {
            period: (len(texts), pytest.approx(len(set(texts)), rel=0.03))
            for period, texts in texts_by_period.items()
        }

    assert_estimates_match(
        monitoring.approx_distinct_reviews(spark, data_dir, f"{tmp_path}/sketches"),
        date.min,
    )
    last_week_df = spark.read.parquet(f"{tmp_path}/sketches").filter(
        "processed_date >= '2024-01-24'"
    )
    assert_estimates_match(estimates.distinct_texts(last_week_df), date(2024, 1, 24))


def test_theme_discovery_recovers_synthetic_complaints(spark):
    phrase_counts = {"hộp móp": 40, "thiếu quà": 30, "tem giả": 20, "": 5}
    rng = random.Random(0)
    samples = [(phrase, 0) for phrase in Counter(phrase_counts).elements()] + [
        ("", -1)
    ] * 400
    results = [
        {
            "id": row_id,
            "review": f"{phrase} {rng.choice(['áo đẹp', 'giá rẻ', 'giao nhanh'])}",
            "pred_others": code,
        }
        for row_id, (phrase, code) in enumerate(samples)
    ]
    themes = records(
        discover_complaint_themes(
            table(spark, "scored_reviews", results), themes=3
        ).orderBy("theme")
    )
    assert [
        (theme["theme"], theme["reviews"], theme["typical_words"][:1])
        for theme in themes
    ] == [
        (0, 5, []),
        (1, 40, ["hộp móp"]),
        (2, 30, ["thiếu quà"]),
        (3, 20, ["tem giả"]),
    ]
    assert all(
        theme["example"].startswith(theme["typical_words"][0]) for theme in themes[1:]
    )


def test_small_theme_is_detected_despite_hundreds_of_higher_ranked_terms(spark):
    long_review = " ".join(
        "x" + "".join(letters) for letters in product("bcdglmn", repeat=3)
    )
    samples = [(long_review, 0)] * 40 + [("tem giả", 0)] * 8 + [("áo đẹp", -1)] * 400
    results = [
        {"id": row_id, "review": text, "pred_others": code}
        for row_id, (text, code) in enumerate(samples)
    ]
    large, small = records(
        discover_complaint_themes(table(spark, "scored_reviews", results), 2).orderBy(
            "theme"
        )
    )
    assert (large["reviews"], small["reviews"], small["typical_words"]) == (
        40,
        8,
        ["tem giả"],
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
def test_each_complaint_is_assigned_to_exactly_one_theme(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = (
        complaints.discover_complaint_themes(spark, data_dir)
        .groupBy("aspect")
        .sum("reviews")
    )
    results = read_records(data_dir, "scored_reviews")
    assert dict(rows(counts)) == Counter(
        aspect for row in results for aspect in ASPECTS if row[f"pred_{aspect}"] == 0
    )
