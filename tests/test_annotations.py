"""Tests for reading annotation CSV files. The malformed files here are synthetic."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aspectflow.plans import ingest
from aspectflow.schema import CSV_COLUMNS, MissingColumnsError
from aspectflow.sources import annotations
from tests import brute_force
from tests.support import (
    assert_same_rows,
    records,
    rows,
    session_settings,
    read_records,
    table,
)

HEADER = ",".join(CSV_COLUMNS)


def test_records_match_python_csv_reader(spark, data_dir):
    expected = brute_force.csv_records(read_records(data_dir, "review_files"))
    assert_same_rows(
        ingest.load_labelled_csv(spark, data_dir),
        [tuple(record.values()) for record in expected],
    )


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(st.text('",,\n\r a1\\', max_size=25), min_size=30, max_size=40))
def test_arbitrary_quotes_commas_and_newlines_match_python_csv_reader(spark, bodies):
    files = [
        {"file_id": n, "dataset": "train", "content": f"{HEADER}\n{body}"}
        for n, body in enumerate(bodies)
    ]
    assert records(
        annotations.parse_labelled_records(table(spark, "review_files", files))
    ) == brute_force.csv_records(files)


def test_large_quoted_field_is_parsed_intact(spark):
    files = [
        {
            "file_id": 1,
            "dataset": "train",
            "content": HEADER + '\n"' + 'a,""\n' * 200_000 + '",1',
        }
    ]
    (record,) = records(
        annotations.parse_labelled_records(table(spark, "review_files", files))
    )
    assert (record["review"], record["label_price"]) == ('a,"\n' * 200_000, 1)


def test_header_validation_requires_exact_column_names(spark, data_dir):
    expected = []
    for file in read_records(data_dir, "review_files"):
        header, *_ = brute_force.csv_lines(file["content"]) or [[]]
        missing_columns = [name for name in CSV_COLUMNS if name not in header]
        errors = {
            "absent": file["content"] is None,
            "empty": not header,
            "missing_columns": missing_columns,
        }
        status = next((error for error, applies in errors.items() if applies), "ok")
        expected.append(
            (
                file["file_id"],
                status,
                missing_columns,
                sum(name not in CSV_COLUMNS for name in header),
            )
        )
    assert_same_rows(ingest.validate_csv_headers(spark, data_dir), expected)


def test_check_datasets_reports_file_and_record_counts(spark, odd_dir):
    assert_same_rows(
        ingest.check_datasets(spark, odd_dir),
        [("train", 5, 3, 300, True), ("test", 4, 3, 45, True)],
    )


def test_dataset_without_files_is_not_ready(spark, empty_dir):
    assert_same_rows(
        ingest.check_datasets(spark, empty_dir),
        [("train", 0, 0, 0, False), ("test", 0, 0, 0, False)],
    )


def test_load_partitions_by_dataset_and_reports_rejected_files(
    spark, odd_dir, tmp_path, caplog
):
    ingest.load_labelled_csv(spark, odd_dir, str(tmp_path))
    partition_dirs = {path.name for path in (tmp_path / "reviews").glob("dataset=*")}
    assert partition_dirs == {"dataset=train", "dataset=test", "dataset=spare"}
    rejected_df = spark.read.parquet(f"{tmp_path}/refused").select("file_id", "status")
    assert_same_rows(rejected_df, [(2, "missing_columns"), (3, "absent"), (7, "empty")])
    assert "3 files were refused" in caplog.text


def test_every_record_is_published_once(spark, data_dir):
    expected = Counter(
        record["review"] or ""
        for record in brute_force.csv_records(read_records(data_dir, "review_files"))
    )
    assert_same_rows(ingest.publish_review_files(spark, data_dir), expected.items())


def test_read_csv_files_supports_different_column_orders(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f'{HEADER}\n"two\nlines",0,0,0,0,0,0,0,1\n', "utf-8"
    )
    (tmp_path / "b.csv").write_text(
        ",".join(reversed(CSV_COLUMNS)) + "\n2,0,0,0,0,0,0,-1,đẹp\n", "utf-8-sig"
    )
    parsed_df = annotations.parse_labelled_records(
        annotations.read_csv_files(spark, str(tmp_path), "train")
    )
    assert_same_rows(
        parsed_df.select("review", "label_price", "label_others"),
        [("two\nlines", 0, 1), ("đẹp", -1, 2)],
    )


def test_read_reviews_csv_resolves_columns_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f'Batch,{HEADER}\n7,"say ""hi"",\nok",1.0,x,0,0,0,0,0,2\n', "utf-8"
    )
    reviews_df = annotations.read_reviews_csv(spark, str(tmp_path)).drop("review_id")
    assert rows(reviews_df) == [('say "hi",\nok', 1, None, 0, 0, 0, 0, 0, 2)]


def test_read_reviews_csv_raises_on_missing_required_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER.replace("Size", "size") + "\n", "utf-8")
    with pytest.raises(MissingColumnsError, match="Size"):
        annotations.read_reviews_csv(spark, str(tmp_path))


def test_review_ids_are_independent_of_partitioning(spark, tmp_path):
    for name in "abcdef":
        (tmp_path / f"{name}.csv").write_text(
            "\n".join([HEADER, *(f"{name}{n}" for n in range(20))]), "utf-8"
        )

    def read_reviews_by_id(max_partitions):
        with session_settings(
            spark, {"spark.sql.files.maxPartitionNum": max_partitions}
        ):
            return dict(
                rows(
                    annotations.read_reviews_csv(spark, str(tmp_path)).select(
                        "review_id", "review"
                    )
                )
            )

    assert (
        read_reviews_by_id("1") == read_reviews_by_id("6")
        and len(read_reviews_by_id("1")) == 120
    )
