"""Run one corpus job on a directory of tables: `python -m matinee.llm JOB DATA_DIR OUT_DIR`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from matinee.llm import jobs
from matinee.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.toxicity_scores,
        jobs.quality_scores,
        jobs.near_duplicate_documents,
        jobs.source_mixture,
        jobs.token_counts,
        jobs.sentencepiece_round_trip,
        jobs.token_id_store,
        jobs.embedding_near_duplicates,
        jobs.nearest_embeddings,
        jobs.warc_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Write the job's result to `OUT_DIR/result` as Parquet, and any files of its own beside it."""
    parser = argparse.ArgumentParser(
        prog="matinee.llm",
        description=main.__doc__,
        epilog="\n".join(
            f"{name:28}{inspect.getdoc(job)}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("data_dir", metavar="DATA_DIR")
    parser.add_argument("out_dir", metavar="OUT_DIR")
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    spark = SparkSession.getActiveSession() or build_session()
    writes_files = "out_dir" in inspect.signature(job).parameters
    job_dirs = [args.data_dir, args.out_dir] if writes_files else [args.data_dir]
    job(spark, *job_dirs).write.parquet(f"{args.out_dir}/result")


if __name__ == "__main__":
    main()
