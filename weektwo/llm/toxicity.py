"""Score texts for toxicity after reversing obfuscation used to evade word filters."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weektwo.llm.arrays import (
    lengths_to_offsets,
    make_translation_table,
    distinct,
    list_column,
    slice_by_size,
    split_words,
)
from weektwo.llm.deobfuscation import Deobfuscator
from weektwo.llm.examples import deduplicate_labels, sample_examples
from weektwo.llm.tasks import map_batches, map_column, workspace

# A cue is a word-prefix feature of one of these lengths. A trailing space marks a whole word.
_CUE_LENGTHS = (5, 7, 40)
_FOLDING = make_translation_table(b"", lower_case=False)
_SLICE_BYTES = 4 << 20
_MIN_LIFT = 4
_SPARSITY = 4.0
_LEAST_WEIGHT, _MOST_WEIGHT = 1e-4, 10.0
_NUM_ITERATIONS = 60


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model over the distinct cues in a deobfuscated text.

    Each cue, and the `background` term, multiplies the probability that the text is harmless by
    `exp(-weight)`. One strong cue is sufficient, and adding harmless text cannot dilute it.
    """

    deobfuscator: Deobfuscator
    base_rate: float
    weights: dict[str, float]
    background: float = 0.0

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null or empty text gets the minimum score."""
        if not self.weights:
            return F.lit(self.base_rate)
        return map_column(text, self.score_batch, "double", _SLICE_BYTES)

    def score_batch(self, texts: pa.Array) -> pa.Array:
        rows, cues = _Cues(self.deobfuscator.restore_batch(texts)).among(
            pa.array([*self.weights])
        )
        raw_scores = np.bincount(
            rows, np.array([*self.weights.values()])[cues], len(texts)
        )
        return pa.array(-np.expm1(-self.background - raw_scores))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    per_class: int = 15_000,
) -> ToxicityModel:
    """Fit the character model on all documents and the cue weights on the labelled ones.

    Texts are deduplicated, and at most `per_class` toxic (1) and harmless (0) texts are sampled;
    see `sample_examples`. Cues are counted in Spark, and weights are fitted jointly for those with
    high lift in toxic texts. If no cue qualifies, every text scores the toxic base rate of the
    labelled texts, or 0 if there are none.
    """
    deobfuscator = Deobfuscator.fit(documents)
    with workspace(documents.sparkSession) as materialize:
        deduplicated_df = materialize(
            deduplicate_labels(documents, labels, label_column)
        )
        examples = sample_examples(documents, deduplicated_df, "label", per_class)
        base_rate = examples.positive_share(default=0.0)
        restored = materialize(
            examples.rows.withColumn("text", deobfuscator.restore("text"))
        )
        class_counts = dict(restored.groupBy("label").count().collect())
        if (
            len(class_counts) < 2
            or not (
                cue_stats := _select_discriminative_cues(restored, class_counts)
            ).num_rows
        ):
            return ToxicityModel(deobfuscator, base_rate, {})
        vocabulary = cue_stats["cue"].combine_chunks()
        cue_ids = map_column(
            "text", partial(_list_cues, known=vocabulary), "array<int>"
        )
        toxic_docs = (
            restored.filter("label = 1")
            .select("doc_id", cue_ids.alias("cues"))
            .toArrow()
        )

    cues = vocabulary.to_pylist()
    postings = _build_postings(
        toxic_docs.sort_by("doc_id")["cues"], cue_stats["toxic"].to_numpy()
    )
    sample_weights = examples.weights(
        np.repeat([1, 0], [class_counts[1], class_counts[0]])
    )
    harmless_totals = sample_weights[-1] * np.append(
        class_counts[0], cue_stats["harmless"].to_numpy()
    )
    background, weights = _fit_weights(
        postings, sample_weights[: class_counts[1]], harmless_totals
    )
    nonzero_weights = {
        cue: weight for cue, weight in zip(cues, weights.tolist()) if weight
    }
    whole_words = (cue for cue in cues if cue.endswith(" "))
    words = [
        word
        for word in whole_words
        if any(word[:length] in nonzero_weights for length in _CUE_LENGTHS)
    ]
    return ToxicityModel(
        deobfuscator.favouring(words), base_rate, nonzero_weights, background
    )


class _Cues:
    """Word-prefix features extracted from a batch of deobfuscated texts."""

    def __init__(self, restored: pa.Array) -> None:
        words, offsets = split_words(restored, _FOLDING)
        encoded = words.dictionary_encode()
        terminated_words = pc.binary_join_element_wise(encoded.dictionary, "", " ")
        self._forms = [
            pc.utf8_slice_codeunits(terminated_words, 0, length)
            for length in _CUE_LENGTHS
        ]
        self._words = encoded.indices.to_numpy()
        self._rows = np.repeat(np.arange(len(restored)), np.diff(offsets))

    def all(self) -> pa.Array:
        return pa.concat_arrays(self._forms).unique()

    def among(self, known: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (row index, cue index) pairs for the cues in `known`."""
        pairs = []
        for prefixes in self._forms:
            cues = pc.index_in(prefixes, known).fill_null(-1).to_numpy()[self._words]
            matches = np.flatnonzero(cues >= 0)
            pairs.append(self._rows[matches] << 32 | cues[matches])
        pairs = distinct(np.concatenate(pairs))
        return pairs >> 32, pairs & 0xFFFFFFFF


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(batch["text"], _SLICE_BYTES):
            slice_cues = _Cues(batch["text"][row_slice])
            rows, cues = slice_cues.among(vocabulary := slice_cues.all())
            is_toxic = batch["label"][row_slice].to_numpy()[rows] == 1
            toxic_counts = np.bincount(cues[is_toxic], minlength=len(vocabulary))
            harmless_counts = np.bincount(cues[~is_toxic], minlength=len(vocabulary))
            yield pa.record_batch(
                {"cue": vocabulary, "toxic": toxic_counts, "harmless": harmless_counts}
            )


def _select_discriminative_cues(
    restored: DataFrame, class_counts: dict[int, int]
) -> pa.Table:
    """Return each `cue` with high lift in toxic texts, with its `toxic` and `harmless` counts.

    `class_counts` maps labels to text counts. The strongest cues come first, longest first on ties.
    """
    counts_df = map_batches(
        restored, _count_cues, "cue string, toxic long, harmless long"
    )
    toxic_count = F.sum("toxic")
    harmless_count = F.sum("harmless")
    lift = (toxic_count / class_counts[1]) / (
        (harmless_count + 1) / (class_counts[0] + 1)
    )
    selected_df = (
        counts_df.groupBy("cue")
        .agg(
            toxic_count.alias("toxic"),
            harmless_count.alias("harmless"),
            lift.alias("lift"),
        )
        .filter((F.col("toxic") > 1) & (F.col("lift") >= _MIN_LIFT))
        .orderBy(F.desc(F.col("toxic") * F.log("lift")), F.desc(F.length("cue")), "cue")
    )
    return selected_df.toArrow()


def _list_cues(restored: pa.Array, known: pa.Array) -> pa.Array:
    rows, cues = _Cues(restored).among(known)
    return list_column(
        cues.astype(np.int32), np.searchsorted(rows, np.arange(len(restored) + 1))
    )


def _build_postings(cues: pa.ChunkedArray, counts: np.ndarray) -> list[np.ndarray]:
    """Build a posting list of row indices for each cue, given its document frequency in `counts`."""
    offsets = lengths_to_offsets(counts)
    rows = np.empty(offsets[-1], np.min_scalar_type(len(cues)))
    write_positions = offsets[:-1].copy()
    for row, row_cues in enumerate(cues):
        cue_ids = row_cues.values.to_numpy()
        rows[write_positions[cue_ids]] = row
        write_positions[cue_ids] += 1
    return np.split(rows, offsets[1:-1])


def _fit_weights(
    postings: list[np.ndarray], sample_weights: np.ndarray, harmless_totals: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the background and cue weights by coordinate descent on the L1-penalised likelihood.

    The penalty zeroes out words that merely co-occur with insults in the training data. It
    decreases with the number of toxic texts containing a cue, so a frequent insult is sufficient
    on its own, even if it mostly co-occurs with other insults.

    `postings` and `sample_weights` cover the toxic texts. Harmless texts enter the likelihood only
    through `harmless_totals`: their total sample weight, followed by the total for each cue.
    """
    toxic_rows = [np.arange(len(sample_weights)), *postings]
    linear_costs = harmless_totals + _SPARSITY / np.array(
        [len(rows) for rows in toxic_rows]
    )
    weights = np.zeros(len(toxic_rows))
    raw_scores = np.full(len(sample_weights), 0.01)
    weights[0] = raw_scores[0]
    weighted_odds = sample_weights * _harmless_odds(raw_scores)
    for _ in range(_NUM_ITERATIONS):
        for feature, rows in enumerate(toxic_rows):
            gradient = linear_costs[feature] - weighted_odds.take(rows).sum()
            if gradient >= 0 and not weights[feature]:
                continue
            curvature = weighted_odds[rows] @ (1 + _harmless_odds(raw_scores[rows]))
            step = -gradient / max(curvature, abs(gradient))
            # The likelihood is steep near zero, so shrink a weight by at most half per step.
            weight = min(
                max(weights[feature] + step, weights[feature] / 2), _MOST_WEIGHT
            )
            if weight < _LEAST_WEIGHT:
                weight = 0.0 if feature else _LEAST_WEIGHT
            raw_scores[rows] += weight - weights[feature]
            weighted_odds[rows] = sample_weights[rows] * _harmless_odds(
                raw_scores[rows]
            )
            weights[feature] = weight
    return weights[0], weights[1:]


def _harmless_odds(raw_scores: np.ndarray) -> np.ndarray:
    return np.exp(-raw_scores) / -np.expm1(-raw_scores)
