"""Build training shards from raw documents: filter toxicity, deduplicate, decontaminate, then mix and shard.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and `benchmark` tables.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from stratamart import build_session
from stratamart.llm.columns import pack_columns, unpack_columns
from stratamart.llm.decontamination import drop_contaminated
from stratamart.llm.mixing import mix_sources
from stratamart.llm.queries import MIXTURE_CONFIG, NUM_SHARDS, read_table
from stratamart.llm.sharding import assign_shards, write_shards
from stratamart.llm.simhash import drop_near_duplicates
from stratamart.llm.toxicity import fit_toxicity
from stratamart.llm.training import assign_fold
from stratamart.storage.location import TemporaryFolder
from stratamart.storage.scratch import materialize, scratch_scope, get_shared_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the clause grammar flags as toxic. One of five label folds is held out for evaluation."""
    return fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(assign_fold(5) != 0)
    ).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of SimHash near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. A document appears once per epoch that samples it."""
    return unpack_columns(
        mix_sources(
            pack_columns(docs, doc_id=docs.doc_id, text=docs.text, source=docs.source),
            **MIXTURE_CONFIG
        )
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a `shard` and `slot` to each row."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each output is materialized as Parquet and deleted once the next is complete."""
    docs = read_table(spark, sf_dir, "documents")
    shared_dir = get_shared_folder(spark)
    with ExitStack() as previous_stack:
        for stage_number, (_, stage) in enumerate(STAGES, start=1):
            with scratch_scope(spark), ExitStack() as current_stack:
                output_dir = (
                    shared_dir
                    if stage_number == len(STAGES)
                    else current_stack.enter_context(TemporaryFolder(shared_dir))
                )
                docs = materialize(stage(spark, docs, sf_dir), output_dir)
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the shards, shuffling each file to spread out repeated documents."""
    parser = ArgumentParser(description="Turn raw documents into training shards.")
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("shards", help="a new folder for the shards")
    options = parser.parse_args(argv)
    write_shards(run(build_session(), options.tables), options.shards, shuffle_seed=0)


if __name__ == "__main__":
    main()
