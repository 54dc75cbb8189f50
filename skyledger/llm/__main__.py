"""Run one of the ready-made corpus jobs over a folder of tables, and store its result under the job's name."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skyledger.llm import queries
from skyledger.session import build_session
from skyledger.sources.folder import Folder

JOBS = {
    job.__name__: job
    for job in (
        queries.language_predictions,
        queries.quality_scores,
        queries.license_scan,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.benchmark_leaks,
        queries.packed_sequences,
        queries.seekable_tokens,
        queries.hash_shards,
        queries.nearest_embeddings,
    )
}
# These jobs also write additional files to a working directory next to their result table.
WRITERS = (queries.seekable_tokens, queries.hash_shards)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        "skyledger.llm",
        description=__doc__,
        epilog="jobs:\n"
        + "\n".join(f"  {name:22}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "--tables", required=True, help="the folder that holds the documents"
    )
    parser.add_argument("--to", required=True, help="the folder to write to")
    parser.add_argument(
        "--shard-bytes",
        type=int,
        default=queries.SHARD_BYTES,
        help="the most text in one shard",
    )
    args = parser.parse_args(argv)

    spark = spark or build_session()
    job = JOBS[args.job]
    job_kwargs = {"work_dir": f"{args.to}/{args.job}"} if job in WRITERS else {}
    if job is queries.hash_shards:
        job_kwargs["shard_bytes"] = args.shard_bytes
    Folder(spark, args.to).write(args.job, job(spark, args.tables, **job_kwargs))


if __name__ == "__main__":
    main()
