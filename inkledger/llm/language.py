"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and each bit is predicted by a binary classifier on character n-grams. Loss-weighted
decoding (Escalera, Pujol and Radeva, 2008) selects the nearest codeword, weighting each bit by its accuracy on that
language, so a few bit errors don't change the prediction. Texts almost as close to a second codeword are flagged as
ambiguous.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import cycle, islice

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    lit,
    row_number,
    xxhash64,
)

from inkledger.llm.frames import (
    map_values,
    evaluate_once,
    pack_columns,
    checkpoint_and_release_shuffle,
    unpack_columns,
    limit_arrow_batch_size,
    sanitize_text,
)
from inkledger.llm.linear import Example, Shards, fit_svm
from inkledger.llm.texts import hash_ngrams, iter_text_chunks, word_codes

UNDETERMINED = "und"

_MAX_LANGUAGES = 2000
_NGRAM_LENGTHS = (1, 2, 3, 4)
_HASH_BITS = 17
# Training texts are split into passages of these lengths so that the classifiers also learn to handle short inputs.
_PASSAGE_CHARS = (8, 16, 32, 64, 128, 256)
_SATURATION_NGRAMS = 64 * len(_NGRAM_LENGTHS)
_SHARD_CHARS_PER_LANGUAGE = 200_000
_MOST_SHARD_CHARS = 4_000_000
_COST, _EPOCHS, _SHARPNESS = 0.3, 3, 4


def build_codewords(num_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language: an exhaustive code for up to six, otherwise the best random code."""
    if num_languages <= 6:
        splits = np.arange(1, 1 << max(0, num_languages - 1))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    balanced_code = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2 - 1,
        round(10 * np.log2(num_languages)),
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _ngram_weight(num_ngrams: int) -> float:
    """Return the weight per n-gram. Margins saturate at sentence length so that mixed-language text stays ambiguous."""
    return min(num_ngrams, _SATURATION_NGRAMS) ** 0.5 / num_ngrams


def _extract_ngrams(text: str) -> np.ndarray:
    return hash_ngrams(word_codes(text), _NGRAM_LENGTHS, _HASH_BITS)


def _iter_passage_examples(
    texts: list[str], labels: np.ndarray, max_chars: int
) -> Iterator[tuple[Example, int]]:
    passage_lengths = cycle(_PASSAGE_CHARS)
    for text, label in zip(texts, labels, strict=True):
        for char_codes in map(
            word_codes,
            islice(iter_text_chunks(text), 0, None, len(text) // max_chars + 1),
        ):
            start = 0
            while start < len(char_codes) - 1:
                end = start + next(passage_lengths)
                ngrams = hash_ngrams(
                    char_codes[start : end + 1], _NGRAM_LENGTHS, _HASH_BITS
                )
                features, counts = np.unique(ngrams, return_counts=True)
                yield (
                    features,
                    (counts * _ngram_weight(len(ngrams))).astype(np.float32),
                ), label
                start = end


def _fit_bit_classifiers(
    code: np.ndarray, max_chars: int, texts: list[str], labels: np.ndarray
) -> np.ndarray:
    if not (passages := list(_iter_passage_examples(texts, labels, max_chars))):
        return np.zeros(0)
    examples, languages = zip(*passages, strict=True)
    languages = np.array(languages)
    # Balance class weights so that each language contributes equally, regardless of its example count.
    costs = _COST * len(languages) / len(code) / np.bincount(languages)[languages]
    return fit_svm(
        examples,
        code[languages],
        costs,
        np.zeros((1 << _HASH_BITS, code.shape[1]), np.float32),
        _EPOCHS,
    )


def _count_correct_bits(
    code: np.ndarray,
    weights: np.ndarray,
    max_chars: int,
    texts: list[str],
    labels: np.ndarray,
) -> np.ndarray:
    correct_counts = np.zeros(code.shape)
    for (features, values), language in _iter_passage_examples(
        texts, labels, max_chars
    ):
        correct_counts[language] += (
            code[language] * (values @ weights.take(features, axis=0)) > 0
        )
    return correct_counts


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained ECOC language classifier.

    ``code`` (codewords) and ``trust`` (decoding weights) have one row per language, and ``weights`` has one row per
    hashed n-gram. All three have one column per bit.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        """Return each bit classifier's margin for the full text. A positive margin predicts +1."""
        total = np.zeros(self.code.shape[1])
        num_ngrams = 0
        for ngrams in map(_extract_ngrams, iter_text_chunks(text)):
            total += np.ones(len(ngrams), np.float32) @ self.weights.take(
                ngrams, axis=0
            )
            num_ngrams += len(ngrams)
        return total * _ngram_weight(num_ngrams)

    def decode(self, margins: np.ndarray, min_lead: float) -> tuple[str, float, bool]:
        """Return the language with the lowest weighted exponential loss, its score, and whether it is ambiguous."""
        losses = (self.trust * np.exp(-self.code * margins.clip(-30, 30))).sum(axis=1)
        scores = (losses.min() / losses) ** _SHARPNESS
        second_score, best_score = np.sort(scores)[-2:] / scores.sum()
        return (
            self.languages[losses.argmin()],
            float(best_score),
            bool(best_score - second_score < min_lead),
        )

    def predict(self, text: str, min_lead: float) -> tuple[str, float, bool]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        return self.decode(self.margins(text), min_lead)


def train_language_model(
    docs: DataFrame,
    *,
    max_examples: int = 500,
    max_example_chars: int = 250_000,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Train a language classifier on up to ``max_examples`` distinct texts per language, sampled by hash.

    Examples longer than ``max_example_chars`` are evenly subsampled to about that length so that they don't dominate
    training. Rows with a null language or no letters are ignored. No other columns are read, and the result doesn't
    depend on row order. Sampling uses only hashes, so only the sampled texts are shuffled.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled_df = (
        docs.select(
            sanitize_text(text).alias("text"), col(lang).cast("string").alias("lang")
        )
        .filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .withColumn("draw", xxhash64("lang", "text"))
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled_hashes = (
        labelled_df.select("lang", "draw")
        .distinct()
        .withColumn("place", rank)
        .filter(col("place") <= max_examples)
    )
    sampled_hashes = checkpoint_and_release_shuffle(sampled_hashes)
    languages = tuple(
        sorted(
            row.lang
            for row in sampled_hashes.filter("place = 1").take(_MAX_LANGUAGES + 1)
        )
    )
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(
            f"{lang} has more than {_MAX_LANGUAGES} values, so it hardly names languages"
        )
    code = build_codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, code, code, np.zeros((0, 0), np.float32))

    sample_df = labelled_df.join(
        broadcast(sampled_hashes.select("draw")), "draw", "left_semi"
    )
    examples = sample_df.withColumn(
        "label", array_position(lit(list(languages)), col("lang")) - 1
    )
    shards = Shards.deal(
        examples, min(_SHARD_CHARS_PER_LANGUAGE * len(languages), _MOST_SHARD_CHARS)
    )
    weights = shards.mean(
        partial(_fit_bit_classifiers, code, max_example_chars),
        (1 << _HASH_BITS, code.shape[1]),
    )
    correct_counts = (
        shards.mean(
            partial(_count_correct_bits, code, weights, max_example_chars), code.shape
        )
        + 1e-9
    )
    return LanguageModel(
        languages,
        code,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
        weights,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, min_lead: float = 0.1, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` (0 to 1), and ``ambiguous`` (the top two scores are within ``min_lead``).

    Prediction uses the full text, reads no other columns and needs no shuffle. The result is ``und`` with score 0 if
    the text is null or has no letters, or if the model has no languages. Ties go to the first language by name. A
    single-language model assigns its language, with score 1, to every text that contains a letter.
    """
    limit_arrow_batch_size(docs.sparkSession)
    result_ddl = "struct<lang_pred: string, score: double, ambiguous: boolean>"
    prediction = map_values(
        sanitize_text(text),
        lambda: partial(model.predict, min_lead=min_lead),
        result_ddl,
    )
    packed_df = pack_columns(docs, verdict=evaluate_once(prediction))
    return unpack_columns(
        packed_df,
        **{name: col("verdict")[name] for name in ("lang_pred", "score", "ambiguous")},
    )
