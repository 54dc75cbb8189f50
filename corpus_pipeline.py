"""Turn raw documents into packed training sequences in five stages, each reading a persisted table.

    spark-submit --py-files skyledger.zip corpus_pipeline.py TABLES_FOLDER WORK_FOLDER [--resume]

The tables folder contains ``documents`` and ``benchmark``. The first four stages preserve their input
columns, regardless of name, and every stage returns an empty table for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.language import fit_language_model, drop_language_rejects
from skyledger.llm.near_duplicates import without_near_duplicates
from skyledger.llm.packing import pack_pieces
from skyledger.llm.queries import SEQUENCE_TOKENS, build_training_pieces
from skyledger.llm.repeats import deduplicate_spans
from skyledger.session import build_session, new_work_folder, create_small_dataframe
from skyledger.sources.folder import Folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the documents' own labels and drop the documents it rejects.

    Texts that are null, empty or contain no letters are dropped. Unlabeled texts are classified like
    any other, and duplicates are kept.
    """
    return drop_language_rejects(docs, fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster with at least 80% similarity on five-word shingles.

    Rows are also deduplicated by id, and rows with a null id are dropped. Texts with no words are never
    treated as near-duplicates.
    """
    return without_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that appear in an earlier document.

    Documents whose words are all removed and rows with a null id are dropped. Null and empty texts are kept.
    """
    return deduplicate_spans(docs, min_words=50)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, and rows with a null id. Null texts are kept."""
    return drop_contaminated(docs, Folder(spark, sf_dir).read("benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the pieces of every row with a non-null id into sequences of 2,048 tokens.

    A null text yields only the end token. Returns the pieces with their positions and token ``ids``.
    """
    packed = pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    work_dir: str | None = None,
    *,
    resume: bool = False
) -> DataFrame:
    """Run the stages on ``documents``, write each output under its stage name, and return the final one.

    With ``resume``, a stage is skipped if ``work_dir`` contains its committed output and that output is no
    older than the previous stage's output or the two input tables (when they have a commit timestamp).
    """
    tables = Folder(spark, sf_dir)
    work = Folder(spark, work_dir or new_work_folder(spark, "corpus"))
    completed_stages = _get_completed_stages(tables, work) if resume else []
    docs = tables.read("documents")
    for name, stage in STAGES:
        docs = (
            work.read(name)
            if name in completed_stages
            else work.write(name, stage(spark, docs, sf_dir))
        )
    return docs


def stage_counts(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Return the input and output row counts of each stage of a completed run.

    Counts come from the file footers. The last stage outputs pieces rather than documents.
    """
    names = [name for name, _ in STAGES]
    counts = [
        df.count()
        for df in (
            Folder(spark, sf_dir).read("documents"),
            *map(Folder(spark, work_dir).read, names),
        )
    ]
    return create_small_dataframe(
        spark,
        list(zip(names, counts, counts[1:])),
        "stage string, rows_in long, rows_out long",
    )


def _get_completed_stages(tables: Folder, work: Folder) -> list[str]:
    completed_stages = []
    upstream_commit_time = max(
        tables.committed_at(name) or 0 for name in ("documents", "benchmark")
    )
    for name, _ in STAGES:
        commit_time = work.committed_at(name)
        if commit_time is None or commit_time < upstream_commit_time:
            break
        completed_stages.append(name)
        upstream_commit_time = commit_time
    return completed_stages


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("tables")
    parser.add_argument("work")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that an earlier run finished",
    )
    arguments = parser.parse_args()
    session = build_session()
    run(session, arguments.tables, arguments.work, resume=arguments.resume)
    stage_counts(session, arguments.tables, arguments.work).show()
