"""Run a ready-made corpus job on a folder of tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from sitemerge.llm import queries
from sitemerge.runtime.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.quality_verdicts,
        queries.near_duplicate_groups,
        queries.repeated_passages,
        queries.mixed_corpus,
        queries.packed_pieces,
        queries.language_model_scores,
        queries.embedding_neighbours,
        queries.url_verdicts,
        queries.archived_pages,
        queries.formatted_conversations,
        queries.exact_copies,
        queries.dataset_manifest,
        queries.spelling_variants,
        queries.respelt_documents,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    job_summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m sitemerge.llm",
        description=__doc__,
        epilog="\n".join(["jobs:", *job_summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "tables",
        help="the folder with one <table>.parquet for each table that the job reads",
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.tables).write.parquet(args.output)
