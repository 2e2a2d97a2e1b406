"""Score text quality by comparing compression under dictionaries trained on good and bad text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weektwo.llm.examples import sample_examples
from weektwo.llm.tasks import map_column, workspace

SIZES_TYPE = "struct<raw: bigint, good: bigint, bad: bigint>"

_COMPRESSION_LEVEL = 3
_FRAME_OVERHEAD = 9
# Texts are compressed in chunks, since a long text would soon act as its own dictionary.
_CHUNK_BYTES = 1024
# Smooth the features with this many bytes of typical text, so very short texts give weak evidence.
_PRIOR_BYTES = 200
_RIDGE_PENALTY = 0.05


@dataclass(frozen=True)
class Dictionaries:
    """Zstandard dictionaries trained on good and bad text."""

    good: bytes
    bad: bytes

    def sizes(self, text: Column | str) -> Column:
        """Return the full text's byte size: `raw`, and compressed with the `good` and `bad` dictionaries."""
        return map_column(text, self.sizes_batch, SIZES_TYPE)

    def sizes_batch(self, texts: pa.Array) -> pa.StructArray:
        contents = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        chunked_texts = [_split_into_chunks(content) for content in contents]
        columns = [[len(content) for content in contents]]
        for dictionary in (self.good, self.bad):
            compress = _make_compressor(dictionary).compress
            columns.append(
                [
                    sum(len(compress(chunk)) - _FRAME_OVERHEAD for chunk in chunks)
                    for chunks in chunked_texts
                ]
            )
        arrays = [pa.array(column, pa.int64()) for column in columns]
        return pa.StructArray.from_arrays(arrays, ["raw", "good", "bad"])


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression on two compression features, each normalized by the raw text size.

    The first is the number of bytes the good dictionary saves over the bad one. The second is the
    smaller compressed size, which distinguishes repetitive text, where neither dictionary matters,
    from text that both dictionaries fit equally well.
    """

    dictionaries: Dictionaries | None
    base_rate: float
    typical: tuple[float, ...] = ()
    slopes: tuple[float, ...] = ()
    intercept: float = 0.0

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good. Null or empty text scores like typical text."""
        if self.dictionaries is None:
            return F.lit(self.base_rate)
        return map_column(text, self.score_batch, "double")

    def score_batch(self, texts: pa.Array) -> pa.Array:
        features = _normalized_features(
            self.dictionaries.sizes_batch(texts), self.typical
        )
        return pa.array(_sigmoid(self.intercept + (features * self.slopes).sum(axis=1)))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_per_class: int = 10_000,
    dictionary_bytes: int = 112_640,
) -> QualityModel:
    """Fit a model on at most `max_per_class` good (1) and bad (0) documents; see `sample_examples`.

    Half of the texts each contribute one excerpt to train their class's dictionary. The other half
    are held out and compressed in full to calibrate the score. If either split is missing a class,
    the model always predicts the fraction of good labels, or 1 if there are no labels.
    """
    examples = sample_examples(documents, labels, label_column, max_per_class)
    fallback_model = QualityModel(None, examples.positive_share(default=1.0))
    with workspace(documents.sparkSession) as store:
        examples_df = store(
            examples.rows.filter("text != ''").withColumn("draw", F.xxhash64("text"))
        )
        start = 1 + F.pmod(
            "draw", F.greatest(F.lit(1), F.length("text") - _CHUNK_BYTES)
        )
        excerpt = F.substring("text", start.cast("int"), F.lit(_CHUNK_BYTES)).cast(
            "binary"
        )
        excerpts = sorted(
            examples_df.filter("draw < 0")
            .select("draw", "label", excerpt)
            .distinct()
            .collect()
        )
        bad_samples, good_samples = (
            [bytes(text) for _, label, text in excerpts if label == n] for n in (0, 1)
        )
        if not (good_samples and bad_samples):
            return fallback_model
        # Dictionaries of unequal size would favour the class with more text.
        dict_size = min(
            dictionary_bytes,
            *(sum(map(len, samples)) for samples in (good_samples, bad_samples)),
        )
        dictionaries = Dictionaries(
            _train_dictionary(good_samples, dict_size),
            _train_dictionary(bad_samples, dict_size),
        )
        holdout_df = examples_df.filter("draw >= 0")
        calibration_data = holdout_df.select(
            "doc_id", "label", dictionaries.sizes("text").alias("sizes")
        )
        calibration_data = calibration_data.toArrow().sort_by("doc_id")

    targets = calibration_data["label"].to_numpy()
    sizes = calibration_data["sizes"].combine_chunks()
    if len(set(targets)) < 2:
        return fallback_model
    features, raw_sizes = _compression_features(sizes)
    baseline = np.median(
        (features / raw_sizes)[targets == int(fallback_model.base_rate >= 0.5)], axis=0
    )
    intercept, *slopes = _fit_logistic_regression(
        _normalized_features(sizes, baseline), targets, examples.weights(targets)
    )
    return QualityModel(
        dictionaries,
        fallback_model.base_rate,
        tuple(baseline),
        tuple(slopes),
        intercept,
    )


def _train_dictionary(samples: list[bytes], dict_size: int) -> bytes:
    """Train a dictionary, falling back to the concatenated samples if there is too little text."""
    try:
        return zstandard.train_dictionary(
            dict_size, samples, k=40, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:dict_size]


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )


def _split_into_chunks(content: bytes) -> list[bytes]:
    size = len(content)
    num_chunks = -(-len(content) // _CHUNK_BYTES)
    return [
        content[n * size // num_chunks : (n + 1) * size // num_chunks]
        for n in range(num_chunks)
    ]


def _compression_features(sizes: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    raw_sizes, good_sizes, bad_sizes = (field.to_numpy() for field in sizes.flatten())
    return (
        np.column_stack([bad_sizes - good_sizes, np.minimum(good_sizes, bad_sizes)]),
        raw_sizes[:, None],
    )


def _normalized_features(
    sizes: pa.StructArray, baseline: tuple[float, ...]
) -> np.ndarray:
    features, raw_sizes = _compression_features(sizes)
    return (features - raw_sizes * baseline) / (raw_sizes + _PRIOR_BYTES)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression with Newton's method and return the intercept and slopes."""
    scales = np.array([1.0, *np.maximum(features.std(axis=0), 1e-6)])
    design_matrix = np.column_stack([np.ones(len(features)), features]) / scales
    coefficients = np.zeros(len(scales))
    for _ in range(50):
        probs = _sigmoid(design_matrix @ coefficients)
        gradient = (
            design_matrix.T @ (weights * (probs - targets))
            + _RIDGE_PENALTY * coefficients
        )
        hessian = (design_matrix.T * (weights * probs * (1 - probs))) @ design_matrix
        step = np.linalg.solve(hessian + _RIDGE_PENALTY * np.eye(len(scales)), gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return coefficients / scales
