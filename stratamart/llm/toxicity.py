"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

A lexicon maps words to grammar symbols. It is seeded with English word lists, and training on labelled documents adds
insults in their languages as weighted terms (words or stems). This includes stems that occur occasionally in non-toxic
texts but in many word forms in toxic ones. A text's evidence is the total weight of its matched clauses, and its
score is a logistic function of the amount and density of that evidence.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stratamart.llm.clause_grammar import (
    ENGLISH_LEXICON,
    TRIGGER_SYMBOLS,
    Grammar,
    Symbol,
    abuse_grammar,
)
from stratamart.llm.columns import with_struct_fields
from stratamart.llm.families import cluster_near_duplicates
from stratamart.llm.scanning import (
    TextBuffer,
    TokenizedWords,
    byte_class,
    group_values_by_text,
    iter_slices,
    pre_aggregate_sums,
    make_text_udf,
    sanitize_text,
)
from stratamart.llm.training import calibrate, sample_labelled_texts, logistic
from stratamart.storage.scratch import materialize, scratch_scope

# Allowed stem lengths. A stem, written like `idiot*`, matches every word with that prefix.
STEM_LENGTHS = (3, 4, 5, 6, 7)
# In training, a stem is counted once per distinct matching word in a document, up to this cap.
MAX_TERM_FREQUENCY = 8
# Extra evidence, in nats, that a stem needs over one that is a letter longer: `idi*` would also match "idiom".
EVIDENCE_PER_LETTER = 3.0
# Lower bound on the word count used to compute evidence density.
MIN_WORDS = 50
# A term is a candidate if its counts are this many times likelier under a 90% toxic rate than under the base rate.
MIN_LIKELIHOOD_RATIO = 100
# A toxic document is covered once the total weight of its insults reaches this value.
COVERAGE_THRESHOLD = 3.0
# A new insult must cover roughly this many distinct documents.
MIN_COVERAGE_GAIN = 2.0
# Number of candidates collected to the driver at a time. Does not affect the resulting lexicon.
CANDIDATES_PER_BATCH = 1_000

_PUNCTUATION = (
    byte_class(rb"[.!?;\n]") * Symbol.END + byte_class(rb"[,:]") * Symbol.PAUSE
).astype(np.int8)
_MATCH_SCHEMA = "n_words bigint, evidence double, clauses array<struct<start: bigint, end: bigint, weight: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Grammar-based toxicity classifier. The defaults give an English model that needs no training.

    `word_classes` maps lower-case words to grammar symbols. `strengths` adds words and stems as insults, each with a
    weight between 0 and 1; it also overrides the default weight of 1 for insults in `word_classes`.
    """

    word_classes: Mapping[str, Symbol] = field(default_factory=ENGLISH_LEXICON.copy)
    strengths: Mapping[str, float] = field(default_factory=dict)
    grammar: Grammar = field(default_factory=abuse_grammar)
    # The intercept, followed by the slopes for evidence amount and evidence density.
    calibration: tuple[float, ...] = (-4.0, 3.0, 1.2)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `n_words`, the matched `clauses`, their total `evidence`, and `score` from 0 to 1, without a shuffle.

        Each clause has a `weight` and spans code points `start` up to `end`. Texts without matches, including null and
        empty ones, get the lowest score. The score depends only on the text, so identical texts score the same.
        """
        classes = dict(self.word_classes)
        grammar = self.grammar
        insults = {
            word: 1.0 for word, symbol in classes.items() if symbol == Symbol.INSULT
        } | dict(self.strengths)
        match_udf = make_text_udf(
            lambda strings: _match_clauses(strings, classes, insults, grammar),
            _MATCH_SCHEMA,
        )
        intercept, *slopes = self.calibration
        log_odds = sum(
            (
                slope * feature
                for slope, feature in zip(slopes, _calibration_features())
            ),
            F.lit(intercept),
        )
        return with_struct_fields(docs, match_udf(sanitize_text())).withColumn(
            "score", logistic(log_odds)
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below the threshold, with their original columns."""
        scored = self.score(docs.select(F.struct("*").alias("row"), "text"))
        return scored.filter(F.col("score") < threshold).select("row.*")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 100_000,
    max_insults: int = 5_000,
    start: ToxicityModel | None = None,
) -> ToxicityModel:
    """Add up to `max_insults` lexicon terms and calibrate the model on at most `max_examples` labelled documents.

    The best terms are selected from all words and stems, however many qualify. Exact and near duplicates with the same
    label are merged into one example that contains all their words.

    `start` is the initial model, English by default. It is returned unchanged unless both classes have examples.
    """
    model = start or ToxicityModel()
    with scratch_scope(docs.sparkSession):
        texts = cluster_near_duplicates(
            sample_labelled_texts(docs, labels, label_col, max_examples)
        )
        examples = _merge_cluster_examples(texts)
        toxic_rate = examples.agg(F.avg("label")).first()[0]
        if toxic_rate in (None, 0, 1):
            return model
        counts = materialize(_count_term_occurrences(examples))
        seed_insults = [
            word
            for word, symbol in model.word_classes.items()
            if symbol == Symbol.INSULT
        ]
        # Down-weight seed insults according to how often they occur in non-toxic documents.
        seed_weights = counts.filter(F.col("form").isin(seed_insults)).selectExpr(
            "form", "(toxic + 2) / (uses + 2)"
        )
        learned_weights = _learn_term_weights(examples, counts, toxic_rate, max_insults)
        model = replace(
            model,
            strengths={
                **model.strengths,
                **learned_weights,
                **dict(seed_weights.collect()),
            },
        )
        intercept, *slopes = calibrate(
            model.score(texts),
            _calibration_features(),
            model.calibration,
            1 / F.col("members"),
        )
    # Clamp the coefficients so that, for any labels, a text without matches is non-toxic and no match lowers a score.
    return replace(
        model,
        calibration=(min(intercept, -1.0), *(max(slope, 0.0) for slope in slopes)),
    )


def _merge_cluster_examples(examples: DataFrame) -> DataFrame:
    """Merge each near-duplicate cluster into one example with all its words, using `family` as the `doc_id`."""

    def extract_words(strings: pa.Array) -> dict:
        text_ids, word_ids, vocab = _get_distinct_words(strings)
        return {
            "words": group_values_by_text(text_ids, vocab.take(word_ids), len(strings))
        }

    texts = examples.withColumn("doc_id", F.col("family"))
    words = with_struct_fields(
        texts.filter("members > 1"),
        make_text_udf(extract_words, "words array<string>")("text"),
    )
    distinct_words = words.select(
        "doc_id", "label", F.explode("words").alias("word")
    ).distinct()
    merged = distinct_words.groupBy("doc_id", "label").agg(
        F.array_join(F.collect_list("word"), " ").alias("text")
    )
    return texts.filter("members = 1").select(merged.columns).union(materialize(merged))


def _calibration_features() -> list[Column]:
    return [
        F.log1p("evidence"),
        F.expr(f"log1p(100 * evidence / greatest(n_words, {MIN_WORDS}))"),
    ]


def _tokenize(strings: pa.Array) -> tuple[TextBuffer, TokenizedWords, pa.Array]:
    """Split texts into words and return the text buffer, the words and their lower-cased vocabulary."""
    texts = TextBuffer(strings)
    words = TokenizedWords(texts, texts.in_letter())
    return texts, words, pc.utf8_lower(words.vocabulary).cast(pa.string())


def _extract_stems(vocab: pa.Array) -> Iterator[pa.Array]:
    """Yield one array of stems per stem length, with null for words shorter than that length."""
    lengths = pc.utf8_length(vocab)
    for stem_length in STEM_LENGTHS:
        yield pc.if_else(
            pc.less(lengths, stem_length),
            None,
            pc.utf8_replace_slice(vocab, stem_length, 2**31, "*"),
        )


def _lookup_terms(
    terms: pa.Array, lexicon: Mapping[str, float], default: float
) -> np.ndarray:
    indices = (
        pc.index_in(terms, pa.array(list(lexicon), pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    return np.array([*lexicon.values(), default])[indices]


def _match_clauses(
    strings: pa.Array,
    classes: Mapping[str, Symbol],
    insults: Mapping[str, float],
    grammar: Grammar,
) -> dict:
    texts, words, vocab = _tokenize(strings)
    vocab_weights = np.max(
        [
            _lookup_terms(terms, insults, 0.0)
            for terms in (vocab, *_extract_stems(vocab))
        ],
        axis=0,
    )
    vocab_symbols = _lookup_terms(vocab, classes, Symbol.WORD).astype(np.int8)
    vocab_symbols[(vocab_symbols == Symbol.WORD) & (vocab_weights > 0)] = Symbol.INSULT
    vocab_weights[vocab_symbols != Symbol.INSULT] = 1

    # Merge words and punctuation into one sequence. Each text ends with a line feed, which ends its last clause.
    punct_offsets = np.flatnonzero(_PUNCTUATION[texts.data])
    indices = np.searchsorted(words.begins, punct_offsets)
    symbols = np.insert(
        vocab_symbols[words.ids], indices, _PUNCTUATION[texts.data[punct_offsets]]
    )
    weights = np.insert(vocab_weights[words.ids], indices, 1)
    offsets = np.insert(words.begins, indices, punct_offsets)
    ends = np.flatnonzero(symbols == Symbol.END)
    lengths = np.diff(ends, prepend=-1)
    clause_ids = np.repeat(np.arange(len(ends)), lengths)

    may_match = np.repeat(
        np.bincount(clause_ids[np.isin(symbols, TRIGGER_SYMBOLS)], minlength=len(ends))
        > 0,
        lengths,
    )
    evidence = np.bincount(
        clause_ids[may_match],
        grammar.weigh(symbols[may_match]) * weights[may_match],
        len(ends),
    )
    matched = np.flatnonzero(evidence)
    bounds = np.stack([offsets[(ends - lengths + 1)[matched]], offsets[ends[matched]]])
    text_ids = texts.text_at(bounds[0])
    fields = [*texts.characters_before(bounds), evidence[matched]]
    clauses = pa.StructArray.from_arrays(fields, ["start", "end", "weight"])
    return {
        "n_words": words.counts,
        "evidence": np.bincount(text_ids, evidence[matched], len(texts)),
        "clauses": group_values_by_text(text_ids, clauses, len(texts)),
    }


def _iter_term_occurrences(
    strings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Yield occurrences as (text ids, term ids, term vocabulary), first for words and then for each stem length."""
    text_ids, word_ids, vocab = _get_distinct_words(strings)
    yield text_ids, word_ids, vocab
    for stems in (array.dictionary_encode("encode") for array in _extract_stems(vocab)):
        yield *_sort_and_cap_pairs(
            text_ids, stems.indices.to_numpy()[word_ids], MAX_TERM_FREQUENCY
        ), stems.dictionary


def _get_distinct_words(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the distinct words of each text as (text ids, word ids, vocabulary)."""
    words, lowercased = _tokenize(strings)[1:]
    vocab = lowercased.dictionary_encode()
    return (
        *_sort_and_cap_pairs(words.text, vocab.indices.to_numpy()[words.ids], 1),
        vocab.dictionary,
    )


def _sort_and_cap_pairs(
    text: np.ndarray, term_ids: np.ndarray, max_repeats: int
) -> tuple[np.ndarray, np.ndarray]:
    pairs, counts = np.unique(text << 32 | term_ids, return_counts=True)
    return np.divmod(np.repeat(pairs, np.minimum(counts, max_repeats)), 2**32)


def _count_term_occurrences(examples: DataFrame) -> DataFrame:
    """Count the occurrences of each term (`form`), both overall (`uses`) and in toxic documents (`toxic`)."""

    def count_per_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                is_toxic = batch["label"][rows].to_numpy() == 1
                for text_ids, term_ids, terms in _iter_term_occurrences(
                    batch["text"][rows]
                ):
                    counts = [
                        np.bincount(term_ids),
                        np.bincount(term_ids, is_toxic[text_ids]).astype(np.int64),
                    ]
                    yield pa.table(
                        [terms, *counts], ["form", "uses", "toxic"]
                    ).drop_null()

    partial_counts = examples.select("text", "label").mapInArrow(
        lambda batches: pre_aggregate_sums(count_per_slice(batches), ["form"]),
        "form string, uses bigint, toxic bigint",
    )
    return partial_counts.groupBy("form").agg(
        F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic")
    )


def _learn_term_weights(
    examples: DataFrame, counts: DataFrame, toxic_rate: float, max_insults: int
) -> dict[str, float]:
    """Select the terms that indicate toxicity, weighting each by its smoothed fraction of toxic occurrences."""
    candidates = materialize(_select_candidate_terms(counts, toxic_rate))
    occurrences = materialize(
        _find_candidate_occurrences(examples.filter("label = 1"), candidates)
    )
    term_counts = (
        occurrences.groupBy("form")
        .agg(F.count("*").alias("toxic"))
        .join(candidates, "form")
    )
    weighted = materialize(
        term_counts.selectExpr(
            "form", "merit", "toxic / (toxic + harmless + 2) AS strength"
        )
    )
    selected = islice(
        _greedy_set_cover(occurrences.join(weighted, "form")), max_insults
    )
    return {candidate.form: round(candidate.strength, 6) for candidate in selected}


def _select_candidate_terms(counts: DataFrame, toxic_rate: float) -> DataFrame:
    """Return `form`, `merit` and the `harmless` count of each likely toxic term that overlaps no higher-ranked one."""
    log_ratio = F.expr(
        f"toxic * ln(0.9 / {toxic_rate}D) + (uses - toxic) * ln(0.1 / {1 - toxic_rate}D)"
    )
    candidates = counts.filter(
        (log_ratio > np.log(MIN_LIKELIHOOD_RATIO))
        & F.expr(f"toxic > uses * {toxic_rate}D")
    )
    term_length = F.expr(
        f"if(endswith(form, '*'), length(form) - 1, {max(STEM_LENGTHS) + 1})"
    )
    score = log_ratio + EVIDENCE_PER_LETTER * term_length
    scored = candidates.select(
        "form", score.alias("merit"), F.expr("uses - toxic AS harmless")
    )
    # Only terms with a common prefix can match the same words.
    prefix = F.substring("form", 1, min(STEM_LENGTHS))
    ranked = scored.repartition(prefix).sortWithinPartitions(
        prefix, F.desc("merit"), "form"
    )
    return ranked.mapInArrow(_drop_overlapping_terms, scored.schema)


def _drop_overlapping_terms(
    ranked: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop each term that overlaps one already selected, so that no word is double-counted through its stems."""
    prefix = None
    selected = set()
    covering_stems = set()
    for batch in ranked:
        keep_mask = np.zeros(len(batch), bool)
        for index, term in enumerate(batch["form"].to_pylist()):
            if term[: min(STEM_LENGTHS)] != prefix:
                prefix = term[: min(STEM_LENGTHS)]
                selected = set()
                covering_stems = set()
            literal = term.removesuffix("*")
            stems = {
                f"{literal[:length]}*"
                for length in STEM_LENGTHS
                if length <= len(literal)
            }
            if term not in covering_stems and selected.isdisjoint(stems):
                selected.add(term)
                covering_stems |= stems
                keep_mask[index] = True
        yield batch.filter(keep_mask)


def _find_candidate_occurrences(
    examples: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return one (`doc_id`, `form`) row per occurrence of a candidate term."""

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            for text_ids, term_ids, terms in _iter_term_occurrences(chunk["text"]):
                yield pa.record_batch(
                    [chunk["doc_id"].take(text_ids), terms.take(term_ids)],
                    ["doc_id", "form"],
                ).drop_null()

    texts = examples.select("doc_id", "text")
    occurrences = texts.mapInArrow(
        extract_occurrences, texts.withColumnRenamed("text", "form").schema
    )
    return occurrences.join(candidates, "form", "left_semi")


def _greedy_set_cover(uses: DataFrame) -> Iterator[Row]:
    """Repeatedly yield the candidate that best covers the remaining uncovered toxic documents.

    `uses` has one row per occurrence: the toxic document's `doc_id` and the term's `form`, `merit` and `strength`. A
    word that only co-occurs with real insults, such as a rare word in a heavily duplicated text, adds no coverage.

    Spark computes the marginal gain of every candidate, and the top batch is collected. Gains never increase, so the
    batch stays valid until a candidate outside it could be the best. All gains are then recomputed.
    """
    selected, is_last_batch = [], False
    while not is_last_batch:
        is_selected = F.col("form").isin(selected)
        coverage = (
            uses.filter(is_selected)
            .groupBy("doc_id")
            .agg(F.sum("strength").alias("explained"))
        )
        uncovered = (
            uses.filter(~is_selected)
            .join(coverage, "doc_id", "left")
            .withColumn(
                "unexplained", COVERAGE_THRESHOLD - F.coalesce("explained", F.lit(0.0))
            )
            .filter("unexplained > 0")
        )
        gain = F.expr("round(sum(least(unexplained, 1)) * strength, 6) AS gain")
        eligible = (
            uncovered.groupBy("form", "merit", "strength")
            .agg(gain)
            .filter(F.col("gain") >= MIN_COVERAGE_GAIN)
        )
        batch = eligible.orderBy(F.desc("gain"), F.desc("merit"), "form").take(
            CANDIDATES_PER_BATCH
        )
        if not batch:
            return
        is_last_batch = len(batch) < CANDIDATES_PER_BATCH
        for candidate in _select_from_batch(batch, uncovered, is_last_batch):
            selected.append(candidate.form)
            yield candidate


def _select_from_batch(
    batch: list[Row], uses: DataFrame, is_last_batch: bool
) -> Iterator[Row]:
    """Yield greedy selections from the batch until a candidate outside it could rank higher."""
    batch = sorted(batch, key=lambda row: (-row.merit, row.form))
    terms = [row.form for row in batch]
    weights = np.array([row.strength for row in batch])
    # Collects at most max_examples lists, each with at most CANDIDATES_PER_BATCH distinct indices.
    indices = F.collect_list(
        (F.array_position(F.lit(terms), F.col("form")) - 1).cast("int")
    ).alias("numbers")
    docs = (
        uses.filter(F.col("form").isin(terms))
        .groupBy("doc_id", "unexplained")
        .agg(indices)
        .drop("doc_id")
        .toArrow()
    )
    doc_terms = docs["numbers"].combine_chunks()
    residuals = docs["unexplained"].to_numpy().copy()
    doc_indices = doc_terms.value_parent_indices().to_numpy()
    term_ids = doc_terms.flatten().to_numpy()
    cutoff = (MIN_COVERAGE_GAIN, -len(batch)) if is_last_batch else None
    while len(term_ids):
        # Round so that ties do not depend on document order.
        gains = (
            np.bincount(term_ids, np.minimum(residuals, 1)[doc_indices], len(weights))
            * weights
        ).round(6)
        # Every candidate outside the batch ranks below the lowest initial rank within it.
        cutoff = cutoff or min((gain, -index) for index, gain in enumerate(gains))
        best = int(gains.argmax())
        if (gains[best], -best) < cutoff:
            return
        yield batch[best]
        np.subtract.at(residuals, doc_indices[term_ids == best], weights[best])
        keep_mask = (term_ids != best) & (residuals[doc_indices] > 0)
        doc_indices = doc_indices[keep_mask]
        term_ids = term_ids[keep_mask]
