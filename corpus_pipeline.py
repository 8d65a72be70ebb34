"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage takes a Spark session, the output of the previous stage, and the folder containing the ``documents``,
``labels`` and ``benchmark`` tables. The first four preserve the input schema, including any extra columns, and the
last adds ``copy`` and ``shuffle_key``. Null texts are treated as empty, texts are never truncated, ids may be null
or duplicated, and empty input produces empty output. See each operator's docstring for details.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wattloom.llm.decontamination import drop_contaminated
from wattloom.llm.exact_duplicates import drop_exact_duplicates
from wattloom.llm.mixing import mix_sources
from wattloom.llm.near_duplicates import drop_near_duplicates
from wattloom.llm.queries import REJECT_LABELS, fit_toxicity_chain, read_table
from wattloom.session import build_session
from wattloom.sources.files import Folder, materialize, new_run_folder, scratch_scope
from wattloom.sources.saved_tables import SavedTable
from wattloom.sources.versions import VersionStore


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a classifier chain trained on the labels in ``sf_dir``. Duplicates get the same result."""
    return fit_toxicity_chain(spark, sf_dir).drop_rejected(docs, REJECT_LABELS)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts with a five-word shingle similarity of at least 0.8, keeping one row with the largest id."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a verbatim or edited copy of a benchmark item from ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        stage_folder = Folder(spark, new_run_folder(spark, name))
        stage_folder.create(until_exit=True)
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), f"{stage_folder.path}/rows")
        if previous_folder:
            previous_folder.remove()
        previous_folder = stage_folder
    return docs


def run_pipeline_stages(
    spark: SparkSession, input_folder: str, output_folder: str
) -> dict[str, int]:
    """Save each stage's output as a table named after the stage, and return the row count per stage.

    A restarted job resumes after the last completed stage and does not detect tables that have changed since.
    Raises ``ValueError`` if the output folder was initialized with a different input folder.
    """
    origin_store = VersionStore(spark, f"{output_folder}/origin")
    if not origin_store.completed():
        origin_store.begin().complete({"input": input_folder})
    if (original_input := origin_store.newest().notes["input"]) != input_folder:
        raise ValueError(f"{output_folder} holds the stages of {original_input}")
    docs = read_table(spark, input_folder, "documents")
    row_counts = {}
    for name, stage in STAGES:
        stage_table = SavedTable(spark, f"{output_folder}/{name}")
        with scratch_scope():
            docs = (
                stage_table.read()
                if stage_table.exists()
                else stage_table.replace(stage(spark, docs, input_folder))
            )
        row_counts[name] = docs.count()
    return row_counts


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "input_folder", help="the folder that holds the three Parquet tables"
    )
    parser.add_argument(
        "output_folder",
        help="the folder for the stages, of which mixing holds the training mix",
    )
    options = parser.parse_args()
    print(
        run_pipeline_stages(
            build_session(), options.input_folder, options.output_folder
        )
    )
