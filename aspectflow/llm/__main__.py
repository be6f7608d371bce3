"""``python -m aspectflow.llm <query> --data <folder> --output <table>``"""

from aspectflow.llm import queries
from aspectflow.llm.command import main

main(
    [
        queries.near_duplicate_components,
        queries.url_verdicts,
        queries.backoff_scores,
        queries.secret_spans,
        queries.benchmark_overlap,
        queries.common_line_removal,
        queries.quality_verdicts,
        queries.source_mixture,
        queries.formatted_chats,
        queries.repeated_passage_removal,
    ]
)
