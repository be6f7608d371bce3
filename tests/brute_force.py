"""Row-by-row reference implementations of the library's Spark computations."""

import csv
import hashlib
import io
import itertools
import json
import re
from collections.abc import Iterable, Sequence

import numpy as np
import onnxruntime

from aspectflow.functions.lexicon import VIETNAMESE, Lexicon
from aspectflow.schema import CODES, CSV_COLUMNS, LABEL_COLUMNS
from tests.support import Record, read_records


def words(text: str | None, lexicon: Lexicon = VIETNAMESE) -> list[str]:
    runs = itertools.groupby(
        (text or "").lower(), lambda char: char in lexicon.alphabet
    )
    return ["".join(letters) for is_word, letters in runs if is_word]


def tokens(text: str | None, lexicon: Lexicon = VIETNAMESE) -> list[str]:
    normalized = (lexicon.slang.get(word, word) for word in words(text, lexicon))
    return [word for word in normalized if word not in lexicon.stopwords]


def is_validation(review: Record) -> bool:
    return (
        int(hashlib.md5(f"{review['review_id']}:42".encode()).hexdigest()[:8], 16) % 100
        < 20
    )


def csv_lines(content: str | None) -> list[list[str]]:
    """Parse CSV rows. Bare CRs are masked with a private-use character, as ``csv.reader`` treats them as line ends."""
    text = re.sub(
        "\r(?!\n)", "\ue000", (content or "").removeprefix("\N{BYTE ORDER MARK}")
    )
    csv.field_size_limit(2**30)
    lines = csv.reader(io.StringIO(text, newline=""))
    return [[cell.replace("\ue000", "\r") for cell in line] for line in lines if line]


def csv_records(review_files: Iterable[Record]) -> list[Record]:
    records = []
    for file in review_files:
        header, *lines = csv_lines(file["content"]) or [[]]
        if not set(CSV_COLUMNS) <= set(header):
            continue
        for record_no, line in enumerate(lines, 1):
            review, *cells = (
                (line + [""] * len(header))[header.index(name)] for name in CSV_COLUMNS
            )
            codes = [
                (
                    int(float(cell))
                    if re.fullmatch(r" *(-1|0|1|2)(\.0)? *", cell)
                    else None
                )
                for cell in cells
            ]
            metadata = {
                "file_id": file["file_id"],
                "record_no": record_no,
                "dataset": file["dataset"],
            }
            labels = dict(zip(LABEL_COLUMNS, codes))
            records.append(
                {
                    **metadata,
                    "review": review or None,
                    **labels,
                    "is_valid": None not in codes,
                }
            )
    return records


def topic_reviews(messages: Iterable[Record]) -> dict[tuple[int, int], Record]:
    """Return the messages that contain a review, keyed by (partition, offset)."""
    reviews = {}
    for message in messages:
        try:
            review = json.loads(message["payload"].decode()).get("review")
        except (AttributeError, ValueError):
            continue
        if review is not None:
            text = review if isinstance(review, str) else json.dumps(review)
            reviews[message["topic_partition"], message["topic_offset"]] = {
                **message,
                "review": text,
            }
    return reviews


class Network:
    """Runs inference with an imported ONNX model, one review at a time."""

    def __init__(self, data_dir: str, model_path: str):
        artifact = next(
            row
            for row in read_records(data_dir, "model_artifacts")
            if row["model_path"] == model_path
        )
        self._ids = {
            token: token_id for token_id, token in enumerate(artifact["vocab"])
        }
        self._length = artifact["max_length"]
        onnxruntime.set_default_logger_severity(4)
        self._session = onnxruntime.InferenceSession(artifact["network_file"])

    def probabilities(self, review: str | None) -> np.ndarray:
        ids = [self._ids.get(token, 1) for token in tokens(review)] + [0] * self._length
        return np.concatenate(
            self._session.run(None, {"input_ids": np.array([ids[: self._length]])})
        ).astype(float)

    def codes(self, review: str | None) -> list[int]:
        return (self.probabilities(review).argmax(axis=1) - 1).tolist()


def metrics(
    labelled_rows: Sequence[Record], predictions: Sequence[Sequence[int]]
) -> list[float]:
    """Return the 18 metrics in registry order: per-aspect and mean accuracy, then per-aspect and mean weighted F1."""
    accuracies, f1_scores = [], []
    for index, name in enumerate(LABEL_COLUMNS):
        pairs = [
            (row[name], pred[index])
            for row, pred in zip(labelled_rows, predictions)
            if row[name] in CODES
        ]
        y_true, y_pred = np.array(pairs).T
        accuracies.append(np.mean(y_true == y_pred))
        f1_scores.append(0.0)
        for code in set(y_true[y_true == y_pred]):
            precision = np.mean(y_true[y_pred == code] == code)
            recall = np.mean(y_pred[y_true == code] == code)
            f1_scores[-1] += (
                np.mean(y_true == code) * 2 * precision * recall / (precision + recall)
            )
    return [
        float(value)
        for value in (*accuracies, np.mean(accuracies), *f1_scores, np.mean(f1_scores))
    ]


def mean_accuracy(
    labelled_rows: Sequence[Record], predictions: Sequence[Sequence[int]]
) -> float:
    return metrics(labelled_rows, predictions)[len(LABEL_COLUMNS)]


def not_mentioned_baseline_accuracy(labelled_rows: Sequence[Record]) -> float:
    """Return the accuracy of a baseline that always predicts "not mentioned"."""
    return mean_accuracy(
        labelled_rows, [[-1] * len(LABEL_COLUMNS)] * len(labelled_rows)
    )
