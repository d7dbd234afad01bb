"""Run one corpus job: `python -m gleanery.llm JOB --source FOLDER --result TABLE`."""

from gleanery.cli import main
from gleanery.llm import queries

JOBS = (
    queries.host_quality_rules,
    queries.weak_label_quality,
    queries.toxicity_scores,
    queries.document_languages,
    queries.without_repeated_lines,
    queries.near_duplicate_groups,
    queries.nearest_vectors,
    queries.balanced_mix,
    queries.source_divergence,
    queries.licence_findings,
    queries.repaired_conversations,
    queries.chat_transcripts,
    queries.packing_manifest,
    queries.training_sequences,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
