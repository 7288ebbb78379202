"""Run one corpus job: ``python -m starmart.llm JOB --source-dir FOLDER --output FOLDER``."""

from starmart.llm import jobs
from starmart.llm.command import run_from_command_line

JOBS = (
    jobs.quality_scores,
    jobs.url_verdicts,
    jobs.license_labels,
    jobs.near_duplicate_components,
    jobs.repeated_passage_report,
    jobs.benchmark_overlap,
    jobs.embedding_neighbours,
    jobs.source_mix,
    jobs.shard_placement,
    jobs.token_export,
)

if __name__ == "__main__":
    run_from_command_line({job.__name__: job for job in JOBS})
