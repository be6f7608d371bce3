"""Small tables of edge-case rows. All texts, corrupted payloads and corrupted files are synthetic."""

import csv
import io
import json
import random
from datetime import datetime, timedelta

import numpy as np

from aspectflow.plans.defaults import (
    BASELINE,
    CHALLENGER,
    NETWORK,
    REPORT_TIME,
    SERVED_MODEL,
    STALE_NETWORK,
)
from aspectflow.schema import (
    ASPECTS,
    CODES,
    CSV_COLUMNS,
    LABEL_COLUMNS,
    PRED_COLUMNS,
    WEIGHT_COLUMNS,
)
from aspectflow.training.onnx_writer import INT64, OnnxGraphBuilder
from tests.support import Record

_random = random.Random(7)

# One negative, one positive and one neutral word per aspect.
CUE_WORDS = [
    words.split()
    for words in (
        "đắt rẻ tạm",
        "chậm nhanh kịp",
        "xấu đẹp nhạt",
        "rách bền thường",
        "chật vừa rộng",
        "cáu vui im",
        "chán thích ổn",
        "móp quà xu",
    )
]
FILLER_WORDS = "Áo MUA cho mẹ 100k ko dc mn ntn quá 👍 a1b , !!! hôm nay".split()
EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "👍 123",
    "là và của",
    "nan",
    "dẹp ĐẸP İi",
    'a,"b"\r\nc\\',
    "áo " * 120 + "đắt",
]
VOCAB = [
    "",
    "[UNK]",
    "đẹp",
    None,
    *(word for cues in CUE_WORDS for word in cues),
    "không",
    "mọi_người",
    "rẻ",
]

GOOD_MODEL = "models/good"
NOISY_MODEL = "models/noisy"
WEIGHTLESS_MODEL = "models/weightless"
PRODUCTION_VERSION = "v_20240108_000000"
NEWEST_VERSION = "v_20240128_000001"


def _make_review() -> tuple[str, list[int | None]]:
    """Generate a review text and its sentiment codes, which are occasionally null or invalid."""
    codes = _random.choices(CODES, [6, 2, 2, 1], k=len(ASPECTS))
    tokens = [
        cues[code] for cues, code in zip(CUE_WORDS, codes) if code >= 0
    ] + _random.sample(FILLER_WORDS, 3)
    text = (
        _random.choice(EDGE_CASE_TEXTS)
        if _random.random() < 0.1
        else " ".join(_random.sample(tokens, len(tokens)))
    )
    return text, [
        (
            _random.choice([None, -2, 3, 99, 2**31 - 1])
            if _random.random() < 0.04
            else code
        )
        for code in codes
    ]


def _make_scored_reviews() -> list[Record]:
    bounds = [
        REPORT_TIME - timedelta(hours=hours)
        for hours in (-1, 0, 1, 6, 24, 168, 720, 743)
    ]
    timestamps = [
        bound - timedelta(microseconds=offset) for bound in bounds for offset in (0, 1)
    ]
    # Include a pre-epoch timestamp and one in the DST gap of the test session's time zone.
    timestamps += [
        None,
        None,
        datetime(1969, 12, 31, 23, 59, 30),
        datetime(2023, 3, 12, 2, 30),
    ]
    timestamps += [
        REPORT_TIME - timedelta(seconds=_random.uniform(0, 20 * 86_400))
        for _ in range(120)
    ]
    rows = [(*_make_review(), timestamp) for timestamp in timestamps]
    # Add skew: a single (text, timestamp) pair accounts for a third of the rows.
    rows += [
        (
            "Giao chậm, hộp móp",
            [-1, 0, -1, -1, -1, -1, 0, 0],
            datetime(2024, 1, 30, 10, 0, 1),
        )
    ] * 80
    for second, size, extra_codes in (
        (1, 6, []),
        (2, 4, []),
        (3, 5, [[None] + [-1] * 7]),
    ):
        failed_at = datetime(2024, 1, 29, 8, 0, second)
        batch = [[-1] * 8] * size + extra_codes
        rows += [
            (_make_review()[0] if index else "", codes, failed_at)
            for index, codes in enumerate(batch)
        ]
    ids = _random.sample(range(1, 1000), len(rows) - 1) + [2**40]
    return [
        {
            "id": row_id,
            "review": text,
            **dict(zip(PRED_COLUMNS, codes)),
            "processed_at": timestamp,
        }
        for row_id, (text, codes, timestamp) in zip(ids, rows)
    ]


def _make_labelled_reviews(count: int) -> list[Record]:
    reviews = [_make_review() for _ in range(count)]
    return [
        {
            "review_id": index - 3,
            "review": text if index % 25 else None,
            **dict(zip(LABEL_COLUMNS, codes)),
        }
        for index, (text, codes) in enumerate(reviews + reviews[:5])
    ]


def _make_review_messages() -> list[Record]:
    payloads = [
        json.dumps({"review": _make_review()[0]}, ensure_ascii=bool(index % 2)).encode()
        for index in range(70)
    ]
    payloads += [
        None,
        b"",
        b"ping",
        b"\xff\xfe",
        b'{"review": "cut',
        b"{}",
        b'{"review": null}',
        b'{"Review": "a"}',
    ]
    payloads += [
        b'[{"review": "a"}]',
        b'"a"',
        b'{"review": 5}',
        b'{"stars": 1, "review": ""}',
        b'{"review": "a"} x',
    ]
    start_offsets = (0, 4_090, 32_760, 2**22 - 8, 2**32 - 8, 2**40)
    available_positions = [
        (partition, start + step)
        for partition in (0, 7)
        for start in start_offsets
        for step in range(16)
    ]
    *positions, resend_position = _random.sample(available_positions, len(payloads) + 1)
    timestamps = [
        datetime(1970, 1, 1),
        *(datetime(2024, 1, 28) + timedelta(minutes=20 * step) for step in range(20)),
    ]
    messages = [
        {
            "topic_partition": partition,
            "topic_offset": offset,
            "sent_at": _random.choice(timestamps),
            "payload": payload,
        }
        for (partition, offset), payload in zip(positions, payloads)
    ]
    reformatted_payload = json.dumps(
        json.loads(messages[0]["payload"]), indent=1
    ).encode()
    resent_message = {
        **messages[0],
        "topic_partition": resend_position[0],
        "topic_offset": resend_position[1],
        "payload": reformatted_payload,
    }
    return [*messages, resent_message, *messages[::9], *[messages[1]] * 45]


def _make_review_files() -> list[Record]:
    def make_csv(columns: list[str], count: int, **dialect: object) -> str:
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer, columns, restval="x", extrasaction="ignore", **dialect
        )
        writer.writeheader()
        reviews = (_make_review() for _ in range(count))
        writer.writerows(
            dict(zip(CSV_COLUMNS, [review, *codes])) for review, codes in reviews
        )
        return buffer.getvalue()

    header = ",".join(CSV_COLUMNS)
    duplicate_csv = make_csv(list(CSV_COLUMNS), 20, lineterminator="\n")
    malformed_csv = f'{header},Review\n\nshort,1.0, 2 \n,,,\n""\n5" cao,x,3,,1.00,-1.0,0,0,0,second,surplus\n"never,0\nclosed'
    files = [
        ("train", make_csv(list(CSV_COLUMNS), 150)),
        (
            "train",
            "\N{BYTE ORDER MARK}\r\n"
            + make_csv(["", *CSV_COLUMNS[::-1], "Batch"], 150, quoting=csv.QUOTE_ALL),
        ),
        ("train", make_csv([name.lower() for name in CSV_COLUMNS], 3)),
        ("train", None),
        ("train", header),
        ("test", duplicate_csv),
        ("test", duplicate_csv),
        ("test", "\n\r\n"),
        ("test", malformed_csv),
        ("spare", make_csv(list(CSV_COLUMNS), 2)),
    ]
    return [
        {"file_id": file_id, "dataset": dataset, "content": text}
        for file_id, (dataset, text) in enumerate(files)
    ]


def _make_model_outputs(labelled_reviews: list[Record]) -> list[Record]:
    def make_head_probs(label: int | None, boost_prob: float) -> list[float]:
        counts = [
            _random.randrange(4) + 5 * (code == label and _random.random() < boost_prob)
            for code in CODES
        ]
        return [count / sum(counts) for count in counts] if any(counts) else [0.25] * 4

    outputs = [
        {
            "review_id": row["review_id"],
            "model_name": name,
            "probs": [
                make_head_probs(row[column], boost_prob) for column in LABEL_COLUMNS
            ],
        }
        for row in [*labelled_reviews[2:], {**labelled_reviews[0], "review_id": 9_999}]
        for name, boost_prob in ((BASELINE, 0.5), (CHALLENGER, 0.8))
    ]
    invalid_heads = [
        None,
        [0.5] * 3,
        [0.2] * 5,
        [0.5, None, 0.5, 0],
        [1.5, 0, 0, 0],
        [-0.1, 1, 0, 0],
        [float("nan")] * 4,
    ]
    seven_heads = [[0.25] * 4] * 7
    for output, probs in zip(
        outputs[::3],
        [None, [], seven_heads, *([*seven_heads, head] for head in invalid_heads)],
    ):
        output["probs"] = probs
    return [*outputs, *outputs[::10], *[outputs[-5]] * 90]


def make_cue_network(max_length: int) -> bytes:
    """Build an ONNX model that sums cue-word weights. Inference fails on token IDs beyond ``VOCAB``."""
    graph = OnnxGraphBuilder()
    input_ids = graph.input("input_ids", INT64, ["batch", max_length])
    for aspect, cues in zip(ASPECTS, CUE_WORDS):
        weights = np.array(
            [
                [0.1 * (token == "[UNK]"), *(2.0 * (token == cue) for cue in cues)]
                for token in VOCAB
            ]
        )
        logits = graph.apply(
            "ReduceSum",
            graph.apply("Gather", weights, input_ids),
            np.array([1]),
            keepdims=0,
        )
        graph.output(
            graph.apply("Softmax", logits), f"output_{aspect}", ["batch", len(CODES)]
        )
    return graph.to_bytes()


def _make_model_artifacts() -> list[Record]:
    linear_models = [
        (GOOD_MODEL, 100),
        (NOISY_MODEL, 6),
        (SERVED_MODEL, 750),
        (WEIGHTLESS_MODEL, 100),
    ]
    return [
        *(
            {"model_path": path, "max_length": max_length, "vocab": VOCAB}
            for path, max_length in linear_models
        ),
        {
            "model_path": NETWORK,
            "max_length": 750,
            "vocab": VOCAB,
            "network_file": make_cue_network(750),
        },
        {
            "model_path": STALE_NETWORK,
            "max_length": 4,
            "vocab": [*VOCAB, "mẹ", "nay"],
            "network_file": make_cue_network(4),
        },
    ]


def _make_model_weights() -> list[Record]:
    rows = []
    for path, noise in (
        (GOOD_MODEL, 0),
        (SERVED_MODEL, 1),
        (NOISY_MODEL, 3),
        ("models/no_artifact", 0),
    ):
        for aspect, cues in zip(ASPECTS, CUE_WORDS):
            for index, token in [*enumerate(VOCAB), (len(VOCAB) + 5, "[UNK]")]:
                if token in (*cues, "[UNK]", ""):
                    weights = [
                        4 * (token == cue) + _random.randint(-noise, noise)
                        for cue in ("none", *cues)
                    ]
                    key_fields = {
                        "model_path": path,
                        "aspect": aspect,
                        "token_index": index,
                    }
                    rows.append({**key_fields, **dict(zip(WEIGHT_COLUMNS, weights))})
    return rows


def _make_model_versions() -> list[Record]:
    complete_notes = 'Training metrics: {\n "training_samples": 80, "validation_samples": 20, "epochs": 1, "final_loss": 2}'
    wrong_type_notes = 'Training metrics: {"training_samples": "80", "validation_samples": 2.5, "epochs": 3000000000}'
    loss_only_notes = 'Training metrics: {"final_loss": 1e-3}'
    versions = [
        ("v_20230101_000000", "models/gone", None, None, None, None),
        (
            "v_20231201_000000",
            "models/no_artifact",
            0.7,
            False,
            "imported by hand",
            datetime(2023, 12, 1),
        ),
        (
            "v_20240107_000000",
            NOISY_MODEL,
            0.7,
            True,
            complete_notes,
            datetime(2024, 1, 7),
        ),
        (
            PRODUCTION_VERSION,
            NOISY_MODEL,
            None,
            True,
            complete_notes.removesuffix("}"),
            datetime(2024, 1, 8),
        ),
        (
            "v_20240114_000000",
            WEIGHTLESS_MODEL,
            0.9,
            False,
            wrong_type_notes,
            datetime(2024, 1, 14),
        ),
        (
            "v_20240121_020011",
            "models/candidates/model_v_20240121_020011",
            0.8,
            None,
            complete_notes + "}",
            None,
        ),
        (
            "v_20240128_000000",
            SERVED_MODEL,
            0.95,
            False,
            loss_only_notes,
            datetime(2024, 1, 28),
        ),
        (
            NEWEST_VERSION,
            GOOD_MODEL,
            0.1,
            False,
            'Training metrics: {"a": {"epochs": 2}}',
            datetime(2024, 1, 28),
        ),
    ]
    columns = (
        "version",
        "model_path",
        "avg_accuracy",
        "is_production",
        "notes",
        "created_at",
    )
    return [dict(zip(columns, version)) for version in versions]


_TEST_REVIEWS = _make_labelled_reviews(90)

TABLES = {
    "scored_reviews": _make_scored_reviews(),
    "review_messages": _make_review_messages(),
    "review_files": _make_review_files(),
    "train_reviews": _make_labelled_reviews(300),
    "test_reviews": _TEST_REVIEWS,
    "model_outputs": _make_model_outputs(_TEST_REVIEWS),
    "model_versions": _make_model_versions(),
    "model_artifacts": _make_model_artifacts(),
    "model_weights": _make_model_weights(),
    "documents": [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(
            [
                None,
                "",
                "Er und U: he sah DIE Straße",
                "El niño et le café_2go",
                "the of à",
            ]
        )
    ],
}
