"""Cluster exact and near-duplicate labelled texts so that a heavily duplicated text can count as one example.

Texts are compared by MinHash signatures of their word bigrams. A few edits per hundred words flip too many bits of a
SimHash, but leave most of a MinHash signature unchanged.
"""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratamart.llm.scanning import TextBuffer, TokenizedWords, scramble, make_text_udf
from stratamart.operators.components import find_connected_components
from stratamart.operators.lookup import lookup_join
from stratamart.storage.scratch import materialize

NUM_HASHES = 64
# LSH band size. Each text is compared with the lowest-id node in each of its band buckets.
HASHES_PER_BAND = 4
# Minimum fraction of matching hashes for near duplicates. This estimates the Jaccard similarity of their bigrams.
MIN_SIMILARITY = 0.75


def cluster_near_duplicates(examples: DataFrame) -> DataFrame:
    """Deduplicate `sample_labelled_texts` output by text and label, adding cluster id `family` and size `members`.

    A cluster is a connected component of near duplicates with the same label. The text column is never shuffled.
    """
    signature = make_text_udf(_compute_minhash_signatures, "hashes array<int>")("text")[
        "hashes"
    ]
    signatures_df = examples.select(
        "doc_id",
        "label",
        F.sha2("text", 256).alias("digest"),
        signature.alias("hashes"),
    )
    deduplicated_df = signatures_df.groupBy("digest", "label", "hashes").agg(
        F.min("doc_id").alias("doc_id")
    )
    nodes = materialize(
        deduplicated_df.withColumn("node", F.xxhash64("digest", "label")).drop("digest")
    )
    components = nodes.join(
        find_connected_components(_find_near_duplicate_pairs(nodes)), "node", "left"
    )
    clusters = components.groupBy(F.coalesce("root", "node").alias("family")).agg(
        F.collect_list("doc_id").alias("ids")
    )
    assignments = materialize(
        clusters.selectExpr("family", "size(ids) AS members", "explode(ids) AS doc_id")
    )
    # Safe to broadcast: three numeric columns for a bounded number of examples.
    return examples.join(F.broadcast(assignments), "doc_id")


def _find_near_duplicate_pairs(nodes: DataFrame) -> DataFrame:
    """Return edges (`one`, `other`) between nodes with the same label whose signatures meet MIN_SIMILARITY."""
    bands_expr = f"transform(sequence(1, {NUM_HASHES}, {HASHES_PER_BAND}), at -> xxhash64(label, slice(hashes, at, {HASHES_PER_BAND})))"
    node_bands = nodes.selectExpr("node AS one", f"explode({bands_expr}) AS band")
    bucket_min_node = F.min("one").over(Window.partitionBy("band"))
    pairs = materialize(
        node_bands.select("one", bucket_min_node.alias("other"))
        .filter("one != other")
        .distinct()
    )
    for side in ("other", "one"):
        pairs = lookup_join(
            pairs, nodes.selectExpr(f"node AS {side}", f"hashes AS {side}_hashes"), side
        )
    n_matching_hashes = F.expr(
        "size(filter(one_hashes, (hash, at) -> hash = other_hashes[at]))"
    )
    return pairs.filter(n_matching_hashes >= MIN_SIMILARITY * NUM_HASHES).select(
        "one", "other"
    )


def _compute_minhash_signatures(strings: pa.Array) -> dict:
    texts = TextBuffer(strings)
    words = TokenizedWords(texts, texts.in_letter())
    lowercase_vocab = (
        pc.utf8_lower(words.vocabulary).cast(pa.large_binary()).to_pylist()
    )
    word_hashes = np.fromiter(map(crc32, lowercase_vocab), np.uint64)[words.ids]
    has_words = words.counts > 0
    text_starts = words.firsts[:-1][has_words]
    prev_hashes = np.roll(word_hashes, 1)
    prev_hashes[text_starts] = 0
    bigram_hashes = scramble(prev_hashes << np.uint64(32) | word_hashes)
    signatures = np.zeros((len(texts), NUM_HASHES), np.uint64)
    for i, multiplier in enumerate(
        scramble(np.arange(1, NUM_HASHES + 1)) | np.uint64(1)
    ):
        signatures[has_words, i] = np.minimum.reduceat(
            bigram_hashes * multiplier, text_starts
        )
    return {
        "hashes": pa.FixedSizeListArray.from_arrays(
            signatures.astype(np.int32).ravel(), NUM_HASHES
        )
    }
