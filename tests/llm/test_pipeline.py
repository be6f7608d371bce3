from collections import Counter

import corpus_pipeline
from aspectflow.llm.command import main
from aspectflow.llm.frames import store
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    create_corpus,
    edge_case_texts,
    random_text,
    read_document_texts,
)
from tests.support import read_records


def test_each_stage_processes_full_output_of_previous_stage(spark, small_dir):
    items = [tuple(row.values()) for row in read_records(small_dir, "benchmark")]
    injected = {
        1_000: random_text(1, 300),
        1_001: random_text(1, 290),
        1_002: f"{random_text(2, 80)} {items[0][1]}",
        1_003: random_text(3, 80),
    }
    texts = (
        injected
        | read_document_texts(small_dir)
        | edge_case_texts()
        | dict.fromkeys(range(2_000, 2_010), random_text(4, 60))
    )
    docs, outputs = (
        create_corpus(
            spark, texts, {doc_id: (None, "a", "b")[doc_id % 3] for doc_id in texts}
        ),
        [],
    )
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, small_dir), name)
        assert docs.drop("n_chars").columns == columns
        outputs.append(docs)
    filtered, line_deduped, doc_deduped, decontaminated = (
        collect_by_id(output, "text") for output in outputs[:-1]
    )

    passing_ids = {
        doc_id
        for doc_id, text in texts.items()
        if not brute_force.quality_counts(text)[-1]
    }
    assert injected.keys() <= filtered.keys() <= passing_ids and len(
        filtered
    ) > 0.8 * len(passing_ids)
    assert line_deduped == {
        doc_id: "\n".join(lines)
        for doc_id, lines in brute_force.deduplicate_lines(filtered).items()
        if lines
    }
    assert 2_000 in filtered.keys() - line_deduped.keys()
    assert collect_by_id(outputs[1], "n_chars") == {
        doc_id: len(text) for doc_id, text in line_deduped.items()
    }
    assert doc_deduped.keys() == {
        component
        for _, component, _ in brute_force.jaccard_join(line_deduped, 5, "0.8").values()
    }
    assert decontaminated.keys() == {
        doc_id
        for doc_id, (_, n_hit, _) in brute_force.contamination(
            doc_deduped, items
        ).items()
        if not n_hit
    }
    assert decontaminated.keys() & injected.keys() == {1_000, 1_003}
    copies = Counter(row.doc_id for row in docs.select("doc_id").collect())
    assert copies.keys() < decontaminated.keys() and 1 < max(copies.values()) <= 3


def test_empty_corpus_produces_empty_output(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    main(
        [corpus_pipeline.run],
        ["--data", str(tmp_path), "--output", f"{tmp_path}/mix"],
        spark,
    )
    result_df = spark.read.parquet(f"{tmp_path}/mix")
    assert (
        result_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        and result_df.count() == 0
    )
