"""Queries that run each corpus operator with its production settings. Each takes `(spark, folder)`.

The folder contains the Parquet tables `documents`, `labels`, `benchmark` and `pages`. The classifiers exclude one fold
of the documents from training and flag it as `held_out` for evaluation. Rows with a null `doc_id` belong to no fold:
they are not used for training, and their `held_out` is null.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.frames import alias_columns
from stratamart.llm.decontamination import find_overlap
from stratamart.llm.language_id import fit_language_model
from stratamart.llm.mixing import mix_sources
from stratamart.llm.perplexity import classify_by_perplexity
from stratamart.llm.rule_ensemble import fit_rule_ensemble
from stratamart.llm.sharding import assign_shards, record_bytes
from stratamart.llm.simhash import find_near_duplicate_groups
from stratamart.llm.token_files import write_token_files
from stratamart.llm.toxicity import fit_toxicity
from stratamart.llm.training import assign_fold
from stratamart.llm.url_filter import ALLOW, BLOCK, classify_urls
from stratamart.storage.scratch import get_shared_folder

NUM_SHARDS = 24
# Target near-uniform source weights, with at most four epochs per source.
MIXTURE_CONFIG = {"entropy": 0.998, "max_epochs": 4.0}
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of similar byte size, keeping identical texts adjacent."""
    metadata_columns = alias_columns(
        size=record_bytes(),
        text_crc32=F.expr("crc32(coalesce(text, ''))"),
        text_hash=F.xxhash64("text"),
    )
    manifest = read_table(spark, folder, "documents").select(
        "doc_id", *metadata_columns
    )
    # `grown_shard` is null because adding a shard moves the range boundaries, so no assignment is guaranteed.
    return assign_shards(
        manifest, NUM_SHARDS, size=F.col("size"), group="text_hash"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, with the weight and count of the contributing clauses."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = assign_fold(5) == 0
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    return model.score(docs).select(
        *_classification_columns(held_out),
        "evidence",
        F.size("clauses").alias("n_clauses"),
    )


def temperature_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the corpus toward near-uniform source weights, using its total word count as the budget."""
    return mix_sources(read_table(spark, folder, "documents"), **MIXTURE_CONFIG)


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to shared storage as token files, then read back each document's offset and checksum."""
    token_files = write_token_files(
        read_table(spark, folder, "documents"),
        f"{get_shared_folder(spark)}/tokens-{uuid4().hex}",
    )
    return token_files.documents().selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document against the heuristic rules and its language's perplexity bounds."""
    return classify_by_perplexity(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap with benchmark items, and summarize the matching items."""
    overlap_df = find_overlap(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_columns = alias_columns(
        n_items=F.size("item_ids").cast("long"),
        items_sha256=F.sha2(F.array_join("item_ids", ","), 256),
    )
    return overlap_df.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, using a rule ensemble fitted on the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = assign_fold(3) == 1
    model = fit_rule_ensemble(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return model.score(docs).select(*_classification_columns(held_out))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to similarity to rule-matched URLs."""
    return classify_urls(
        read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's primary language and list its span languages in order of appearance."""
    docs = read_table(spark, folder, "documents")
    held_out = assign_fold(5) == 0
    predictions = fit_language_model(docs.filter(~held_out)).identify(docs)
    languages = F.array_join(F.array_distinct("spans.lang"), ",").alias("languages")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", languages
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its group, linked by Hamming distance of at most 2."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _classification_columns(held_out: Column) -> list[Column | str]:
    return [
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    ]
