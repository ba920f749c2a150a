"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit has a logistic classifier over hashed byte n-grams of the
lowercased text. Loss-weighted decoding (Escalera, Pujol and Radeva, 2008) selects the codeword with the lowest
loss given the classifiers' margins, weighting each classifier by its accuracy on that language.

The model is fitted on a bounded sample and has a fixed size. Prediction reads whole texts and is map-only.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.errors import SettingsError
from tallyhouse.llm.executors import map_text_batches, get_text_buffers

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_NGRAM_ORDERS = (2, 3, 4)
_FEATURE_BITS = 16
_HASH_MULTIPLIER = np.uint32(2654435761)
_SNIPPET_CHARS = 64
_SPACE = ord(" ")
# Normalize ASCII digits, punctuation and control characters to spaces.
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)
_MAX_GATHERED_WEIGHTS = 1 << 19
_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"


@dataclass(frozen=True)
class TrainingSettings:
    """Optimizer settings and size limits for the training sample, which is split evenly across languages.

    About `max_documents` distinct texts are split into 64-character snippets. The model is trained on at
    most `max_snippets` of them for `steps` AdaGrad steps.
    """

    max_documents: int = 8000
    max_snippets: int = 120_000
    max_languages: int = 500
    steps: int = 300
    batch_size: int = 384
    learning_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """`codewords` (±1) and `trust` have a row per language, `weights` one per feature; columns are bits."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Compute the accuracy-weighted logistic loss of each text's margins against each language's codeword."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        return (
            positive_loss @ (self.trust * (self.codewords > 0)).T
            + negative_loss @ (self.trust * (self.codewords < 0)).T
        )

    def predict(self, texts: pa.StringArray, min_gap: float) -> pa.StructArray:
        scorable = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        ) & bool(self.languages)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        gaps = np.zeros(len(texts))
        if scorable.any():
            losses = self.losses(_compute_margins(texts.filter(scorable), self.weights))
            relative_losses = np.sort(
                losses - losses.min(axis=1, keepdims=True), axis=1
            )
            labels[scorable] = np.array(self.languages, object)[losses.argmin(axis=1)]
            # Two codewords differ in about half of their bits, so doubling the loss gap converts it to log-odds.
            scores[scorable] = 1 / np.exp(-2 * relative_losses).sum(axis=1)
            gaps[scorable] = relative_losses[:, 1:].min(axis=1, initial=np.inf)
        columns = [pa.array(labels, pa.string()), scores, ~scorable | (gaps < min_gap)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "ambiguous"])


def fit_language_model(
    labelled_df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Fit a model on rows with a non-null `lang` and at least one letter in `text`."""
    sample = _sample_snippets(labelled_df, settings)
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(settings.seed)
    codes = codewords(len(languages), rng)
    if len(languages) < 2:
        return LanguageModel(
            languages.tolist(),
            codes,
            np.zeros((1 << _FEATURE_BITS, 0), np.float32),
            codes,
        )
    snippets = sample["snippet"].combine_chunks().cast(pa.string())
    weights, accuracy = _fit_bit_classifiers(snippets, labels, codes, settings, rng)
    return LanguageModel(
        languages.tolist(),
        codes,
        weights,
        accuracy / accuracy.sum(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_gap: float = 0.1
) -> DataFrame:
    """Add or replace the `lang_pred`, `score` (0 to 1) and `ambiguous` columns, based only on `text`.

    A prediction is ambiguous if the runner-up's loss is within `min_gap`; ties are broken by language name.
    Null texts and texts without letters are labelled "und" with score 0 and marked ambiguous, as are all
    texts if the model has no languages. Other columns are preserved.
    """
    base_df = docs.drop("lang_pred", "score", "ambiguous")
    prediction = _predict_language(docs.sparkSession, model, min_gap)
    return base_df.select(F.struct("*").alias("row"), prediction.alias("found")).select(
        "row.*", "found.*"
    )


def filter_identified_documents(
    docs: DataFrame, model: LanguageModel, min_gap: float = 0.1
) -> DataFrame:
    """Drop rows that `identify_languages` would mark undetermined or ambiguous, leaving the rest unchanged."""
    return docs.filter(
        ~_predict_language(docs.sparkSession, model, min_gap)["ambiguous"]
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, min_gap: float
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return map_text_batches(
        spark,
        lambda texts: broadcast_model.value.predict(texts, min_gap),
        F.col("text"),
        _PREDICTION_SCHEMA,
    )


def codewords(num_classes: int, rng: np.random.Generator) -> np.ndarray:
    """Build an exhaustive code for up to six classes, or pick the best-separated random dense code for more."""
    if num_classes <= 6:
        splits = np.arange(1, 1 << max(num_classes - 1, 0))
        return (2 * (splits >> np.arange(num_classes)[:, None] & 1) - 1).astype(
            np.float32
        )
    balanced_code = np.tile(
        np.resize(np.float32([1, -1]), (num_classes, 1)), ceil(10 * log2(num_classes))
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_classes, 1)].max(),
    )


def _sample_snippets(labelled_df: DataFrame, settings: TrainingSettings) -> pa.Table:
    """Sample `lang` and `snippet` rows by content hash, independent of ids, row order and duplicate texts."""
    texts_df = labelled_df.select(
        F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
    )
    valid_df = texts_df.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    counts_df = valid_df.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")))
    lang_counts = dict(counts_df.limit(settings.max_languages + 1).collect())
    if len(lang_counts) > settings.max_languages:
        raise SettingsError(
            f"the labels name more than max_languages={settings.max_languages} languages"
        )
    if not lang_counts:
        return pa.table({"lang": [], "snippet": []})

    docs_per_lang = max(settings.max_documents / len(lang_counts), 20)
    fractions = F.create_map(
        *[
            F.lit(x)
            for lang, count in lang_counts.items()
            for x in (lang, docs_per_lang / count)
        ]
    )
    normalized_hash = F.pmod(F.xxhash64("text"), 1 << 52) / (1 << 52)
    sampled_df = valid_df.filter(normalized_hash < fractions[F.col("lang")]).distinct()
    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_SNIPPET_CHARS}}}"), 0)
    snippets_df = sampled_df.select("lang", F.explode(chunks).alias("snippet")).filter(
        F.col("snippet").rlike(_LETTER)
    )
    row_num = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("snippet"))
    )
    capped_df = snippets_df.withColumn("turn", row_num).filter(
        F.col("turn") <= max(settings.max_snippets // len(lang_counts), 1)
    )
    return capped_df.toArrow().sort_by([("lang", "ascending"), ("turn", "ascending")])


def _hash_ngrams(texts: pa.StringArray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hashes of the n-grams ending at each byte (one array per order) and the texts' byte offsets."""
    data, offsets = get_text_buffers(
        pc.binary_join_element_wise(pc.utf8_lower(texts), "", " ")
    )
    normalized = _BYTE_NORMALIZATION_TABLE.take(data)
    # Collapse consecutive spaces without crossing text boundaries, keeping at least one byte per text.
    keep_mask = normalized != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)])

    ngrams = shifted = normalized[keep_mask].astype(np.uint32)
    hashes = []
    for order in range(2, max(_NGRAM_ORDERS) + 1):
        shifted = np.roll(shifted, 1)
        shifted[offsets[:-1]] = _SPACE
        ngrams = ngrams << 8 | shifted
        if order in _NGRAM_ORDERS:
            hashes.append(
                (ngrams * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS).astype(np.uint16)
            )
    return hashes, offsets


def _sum_ngram_weights(
    hashes: list[np.ndarray], offsets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum n-gram weights per text and bit, working in chunks to bound memory use."""
    sums = np.zeros((len(offsets) - 1, weights.shape[1]))
    chunk_size = _MAX_GATHERED_WEIGHTS // max(weights.shape[1], 1)
    for start in range(0, offsets[-1], chunk_size):
        gathered = sum(
            weights.take(features[start : start + chunk_size], axis=0)
            for features in hashes
        )
        first, end = np.searchsorted(offsets[:-1], [start + 1, start + chunk_size]) - [
            1,
            0,
        ]
        sums[first:end] += np.add.reduceat(
            gathered, np.maximum(offsets[first:end] - start, 0), dtype=float
        )
    return sums


def _compute_margins(texts: pa.StringArray, weights: np.ndarray) -> np.ndarray:
    """Compute each classifier's log-odds, averaged per snippet so long mixed-language texts keep low confidence."""
    hashes, offsets = _hash_ngrams(texts)
    return (
        _sum_ngram_weights(hashes, offsets, weights)
        / np.maximum(np.diff(offsets) / _SNIPPET_CHARS, 1)[:, None]
    )


def _sample_balanced_batches(
    labels: np.ndarray, settings: TrainingSettings, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield row indices for each training step, sampling languages uniformly. `labels` must be sorted."""
    class_counts = np.bincount(labels)
    for _ in range(settings.steps):
        batch_labels = rng.integers(len(class_counts), size=settings.batch_size)
        yield (np.cumsum(class_counts) - class_counts)[batch_labels] + rng.integers(
            class_counts[batch_labels]
        )


def _fit_bit_classifiers(
    snippets: pa.StringArray,
    labels: np.ndarray,
    codes: np.ndarray,
    settings: TrainingSettings,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the trained weights and per-language accuracy, measured on each batch before its update."""
    weights = np.zeros((1 << _FEATURE_BITS, codes.shape[1]), np.float32)
    squared_gradients = np.ones_like(weights)
    correct = np.ones(codes.shape)
    total = np.full((len(codes), 1), 2.0)
    for batch in _sample_balanced_batches(labels, settings, rng):
        hashes, offsets = _hash_ngrams(snippets.take(batch))
        targets = codes[labels[batch]]
        signed_margins = targets * _sum_ngram_weights(hashes, offsets, weights)
        np.add.at(correct, labels[batch], signed_margins > 0)
        np.add.at(total, labels[batch], 1)

        residuals = np.repeat(
            targets * np.exp(-np.logaddexp(0, signed_margins)), np.diff(offsets), axis=0
        )
        active_features, inverse = np.unique(
            np.concatenate(hashes), return_inverse=True
        )
        gradient = np.column_stack(
            [
                np.bincount(inverse, np.tile(residual, len(hashes)))
                for residual in residuals.T
            ]
        )
        squared_gradients[active_features] += gradient**2
        weights[active_features] += (
            settings.learning_rate
            * gradient
            / np.sqrt(squared_gradients[active_features])
        )
    return weights, correct / total
