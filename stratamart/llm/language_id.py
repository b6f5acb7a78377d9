"""Language identification with span-level labels for multilingual text.

Candidate languages for each word are filtered by script, then scored with a naive Bayes model over hashed character
n-grams. Viterbi decoding assigns a language to every word with a penalty for each language switch, so that a longer
passage triggers a switch but an isolated word does not.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.llm.columns import with_struct_fields
from stratamart.llm.scanning import (
    TextBuffer,
    TokenizedWords,
    group_values_by_text,
    counts_to_offsets,
    scramble,
    iter_slices,
    pre_aggregate_sums,
    make_text_udf,
    sanitize_text,
)

UNDETERMINED = "und"
# The model is broadcast and takes 1 MB per language.
MAX_LANGUAGES = 256
HASH_BITS = 18
MAX_NGRAM_LENGTH = 4
# Minimum share of a language's words that must be in a script for the language to count as using it.
MIN_SCRIPT_SHARE = 0.02

# Inclusive Unicode code point ranges of the major scripts. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_N_SCRIPTS = len(SCRIPT_RANGES) + 1
# Feature layout: n-gram hash buckets first, then one feature per script.
_N_FEATURES = 2**HASH_BITS + _N_SCRIPTS
_EXCLUDED_LOG_PROB = np.float32(-1e9)
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram bucket `log_probabilities` and a `uses_script` mask for each language, most frequent language first."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray

    def identify(self, docs: DataFrame, switch_penalty: float = 12.0) -> DataFrame:
        """Add language predictions without a shuffle. `spans` gives the `lang` of each code point range [start, end).

        `lang_pred` is the language covering the most letters; ties go to the more frequent language. `score` is its
        share of the letters times its probability for those words. Text in a script that no language uses gets the
        most frequent language and a low score. If the text has no letters or the model is empty, it gets "und" and 0.
        """
        languages = self.languages
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.log_probabilities, self.uses_script)
        )
        # Decoding is vectorized across texts, so large slices are faster, but memory grows with the language count.
        slice_bytes = 64 * 2**20 // max(len(languages), 8)
        predict_udf = make_text_udf(
            lambda strings: _predict(
                strings, languages, *broadcast_model.value, switch_penalty
            ),
            _PREDICTION_SCHEMA,
            slice_bytes,
        )
        return with_struct_fields(docs, predict_udf(sanitize_text()))


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model on n-gram and script counts of rows with a non-null `lang`, dropping languages with no letters."""
    labeled_df = docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    languages = sorted(
        row.lang
        for row in labeled_df.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"a model can have at most {MAX_LANGUAGES} languages")

    def iter_feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                strings = batch["text"].filter(pc.equal(batch["lang"], language))
                counts = sum(
                    _count_features(strings[rows]) for rows in iter_slices(strings)
                )
                nonzero = np.flatnonzero(counts)
                yield pa.table(
                    {
                        "cell": languages.index(language) * _N_FEATURES + nonzero,
                        "uses": counts[nonzero],
                    }
                )

    partial_counts = labeled_df.mapInArrow(
        lambda batches: pre_aggregate_sums(iter_feature_counts(batches), ["cell"]),
        "cell bigint, uses bigint",
    )
    flat_indices, frequencies = (
        partial_counts.groupBy("cell").sum("uses").toArrow().columns
    )
    counts = np.zeros((len(languages), _N_FEATURES), np.float32)
    counts.flat[flat_indices.to_numpy()] = frequencies.to_numpy()
    word_counts = counts[:, -_N_SCRIPTS:].sum(axis=1)
    order = np.argsort(-word_counts, kind="stable")[: np.count_nonzero(word_counts)]
    ngram_probs, script_shares = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[order], [2**HASH_BITS])
    )
    # Give unseen n-grams the same probability in every language to avoid favoring languages with less training data.
    log_probs = np.log(ngram_probs + np.float32(0.05 / 2**HASH_BITS))
    return LanguageModel(
        [languages[index] for index in order],
        log_probs,
        script_shares >= MIN_SCRIPT_SHARE,
    )


def viterbi_decode(
    scores: np.ndarray, word_ids: np.ndarray, word_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the word labels that maximize each text's total score minus `penalty` for each label switch.

    Word j scores `scores[word_ids[j], label]`, and text i consists of the next `word_counts[i]` words. Decoding is
    vectorized across texts.
    """
    longest_first = np.argsort(-word_counts)
    offsets = counts_to_offsets(word_counts)[longest_first]
    active_counts = np.searchsorted(
        -word_counts[longest_first], -np.arange(word_counts.max(initial=0))
    ).tolist()
    labels = np.empty(len(word_ids), np.int64)
    keeps_label = np.empty((len(word_ids), scores.shape[1]), bool)
    relative_scores = np.zeros((len(word_counts), scores.shape[1]), scores.dtype)
    text_indices = np.arange(len(word_counts))
    for step, n_active in enumerate(active_counts):
        positions = offsets[:n_active] + step
        path_scores = np.maximum(relative_scores[:n_active], -penalty) + scores.take(
            word_ids[positions], axis=0
        )
        labels[positions] = best_labels = path_scores.argmax(axis=1)
        relative_scores = (
            path_scores - path_scores[text_indices[:n_active], best_labels, None]
        )
        keeps_label[positions] = relative_scores >= -penalty
    for step in range(len(active_counts) - 1, 0, -1):
        prev_positions = offsets[: active_counts[step]] + (step - 1)
        next_labels = labels[prev_positions + 1]
        labels[prev_positions] = np.where(
            keeps_label[prev_positions, next_labels],
            next_labels,
            labels[prev_positions],
        )
    return labels


class _EncodedVocabulary:
    """A slice's distinct words as one code point array, each lowercased and padded with a space on both sides."""

    def __init__(self, vocabulary: pa.Array):
        lowercased = pc.utf8_lower(vocabulary)
        self.sizes = pc.utf8_length(lowercased).to_numpy() + 2
        self.firsts = counts_to_offsets(self.sizes)[:-1]
        self.points = np.frombuffer(
            TextBuffer(lowercased, b" ", b" ")
            .data.tobytes()
            .decode()
            .encode("utf-32-le"),
            "<u4",
        )

    def letters(self) -> np.ndarray:
        """Count the letters in each word, excluding combining marks."""
        return np.add.reduceat(
            np.char.isalpha(self.points.view("<U1")), self.firsts, dtype=np.int64
        )

    def scripts(self) -> np.ndarray:
        """Return the script ID of each word's first letter."""
        first_letters = self.points[self.firsts + 1]
        script_ids = np.full(len(self.firsts), _N_SCRIPTS - 1)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values()):
            for low, high in ranges:
                script_ids[(low <= first_letters) & (first_letters <= high)] = script_id
        return script_ids

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the hash bucket at every position and a mask of n-grams within one word."""
        remaining_chars = np.repeat(self.firsts + self.sizes, self.sizes) - np.arange(
            len(self.points)
        )
        hashes = np.zeros(len(self.points), np.uint64)
        for length in range(1, MAX_NGRAM_LENGTH + 1):
            hashes = scramble(hashes + np.roll(self.points, 1 - length))
            yield (hashes >> np.uint64(64 - HASH_BITS)).view(
                np.int64
            ), remaining_chars >= length


def _tokenize(
    strings: pa.Array,
) -> tuple[TextBuffer, TokenizedWords, _EncodedVocabulary]:
    texts = TextBuffer(strings)
    words = TokenizedWords(texts, texts.in_letter())
    return texts, words, _EncodedVocabulary(words.vocabulary)


def _count_features(strings: pa.Array) -> np.ndarray:
    _, words, vocab = _tokenize(strings)
    frequencies = np.bincount(words.ids) * (vocab.letters() > 0)
    weights = np.repeat(frequencies, vocab.sizes)
    ngram_counts = sum(
        np.bincount(buckets, weights * in_word, 2**HASH_BITS)
        for buckets, in_word in vocab.ngrams()
    )
    return np.concatenate(
        [ngram_counts, np.bincount(vocab.scripts(), frequencies, _N_SCRIPTS)]
    ).astype(np.int64)


def _score_words(
    vocab: _EncodedVocabulary, log_probabilities: np.ndarray, uses_script: np.ndarray
) -> np.ndarray:
    """Compute the log likelihood of each distinct word in each language."""
    is_candidate = uses_script.T[vocab.scripts()]
    scores = np.zeros(is_candidate.shape, np.float32)
    for buckets, in_word in vocab.ngrams():
        for language in np.flatnonzero(is_candidate.any(axis=0)):
            scores[:, language] += np.add.reduceat(
                log_probabilities[language][buckets] * in_word, vocab.firsts
            )
    # Average over n-gram lengths, as they are highly correlated. An unknown script scores 0 in every language.
    return np.where(
        is_candidate,
        scores / MAX_NGRAM_LENGTH,
        _EXCLUDED_LOG_PROB * is_candidate.any(axis=1, keepdims=True),
    )


def _predict(
    strings: pa.Array,
    languages: list[str],
    log_probabilities: np.ndarray,
    uses_script: np.ndarray,
    penalty: float,
) -> dict:
    n_texts = len(strings)
    n_languages = len(languages)
    if not languages:
        return {
            "lang_pred": [UNDETERMINED] * n_texts,
            "score": np.zeros(n_texts),
            "spans": [[]] * n_texts,
        }
    texts, words, vocab = _tokenize(strings)
    scores = _score_words(vocab, log_probabilities, uses_script)
    letter_counts = vocab.letters()
    valid_indices = np.flatnonzero(letter_counts[words.ids])
    word_ids = words.ids[valid_indices]
    text_ids = words.text[valid_indices]
    labels = viterbi_decode(scores, word_ids, words.per_text(valid_indices), penalty)

    flat_indices = text_ids * n_languages + labels
    letters_by_lang = np.bincount(
        flat_indices, letter_counts[word_ids], n_texts * n_languages
    ).reshape(n_texts, n_languages)
    top_lang = letters_by_lang.argmax(axis=1)
    total_letters = letters_by_lang.sum(axis=1)
    is_top_lang = labels == top_lang[text_ids]
    text_scores = np.stack(
        [
            np.bincount(text_ids, column[word_ids] * is_top_lang, n_texts)
            for column in scores.T
        ],
        axis=1,
    )
    exp_scores = np.exp(text_scores - text_scores.max(axis=1, keepdims=True))
    confidence = exp_scores[np.arange(n_texts), top_lang] / exp_scores.sum(axis=1)

    label_names = pa.array([*languages, UNDETERMINED])
    is_start = np.diff(flat_indices, prepend=-1) != 0
    is_end = np.diff(flat_indices, append=-1) != 0
    bounds = texts.characters_before(
        np.stack(
            [words.begins[valid_indices[is_start]], words.ends[valid_indices[is_end]]]
        )
    )
    spans = pa.StructArray.from_arrays(
        [*bounds, label_names.take(labels[is_start])], ["start", "end", "lang"]
    )
    return {
        "lang_pred": label_names.take(np.where(total_letters, top_lang, n_languages)),
        "score": confidence
        * letters_by_lang.max(axis=1)
        / np.maximum(total_letters, 1),
        "spans": group_values_by_text(text_ids[is_start], spans, n_texts),
    }
