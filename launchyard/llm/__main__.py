"""Run a corpus job from the command line."""

from launchyard.cli import main
from launchyard.llm import jobs

GROUPS = {
    "Clean": [jobs.quality_verdicts, jobs.near_duplicates, jobs.repeated_passages],
    "Scan and score": [
        jobs.secret_findings,
        jobs.license_findings,
        jobs.language_model_scores,
    ],
    "Lay out for training": [
        jobs.source_mix,
        jobs.packed_sequences,
        jobs.stratified_shards,
    ],
    "Search": [jobs.nearest_embeddings],
}

if __name__ == "__main__":
    main(groups=GROUPS)
