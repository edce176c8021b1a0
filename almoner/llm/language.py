"""Language identification by selecting the character model with the lowest cross-entropy on a text."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    floor,
    lit,
    log2,
    make_valid_utf8,
    median,
    percentile,
    pmod,
    when,
    xxhash64,
)

from almoner.llm import tasks
from almoner.llm.arrays import row_sums
from almoner.llm.kneser_ney import SYMBOL_BITS, CharacterModel, character_ngrams
from almoner.llm.tasks import Batches
from almoner.operators.joins import join_aggregate
from almoner.storage.scratch import ScratchFolder

UNDETERMINED = "und"

# Cross-entropy noise scales with 1 / sqrt(length) in short texts. Above roughly this length, content dominates.
MIN_STABLE_SYMBOLS = 200

_SCORING_BYTES = 2**22
_COUNTING_BYTES = 2**24


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for a language identifier.

    N-grams are counted over all labelled texts, and each language keeps its most frequent, up to an equal share of
    ``max_grams``. For calibration, one text in ``calibration_folds`` is held out and scored. The rejection threshold
    rejects a ``false_rejections`` fraction of those, but is at least ``min_margin_bits`` per symbol above the
    language's median.
    """

    max_grams: int = 2**21
    calibration_folds: int = 8
    false_rejections: float = 0.001
    min_margin_bits: float = 1.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and baseline cross-entropies, with the margin allowed above the baseline before rejection."""

    models: dict[str, CharacterModel]
    usual_bits: dict[str, float]
    margin_bits: float

    def identify(self, docs: DataFrame) -> DataFrame:
        """Score each row's full text and return ``doc_id``, ``lang_pred``, ``score``, ``bits`` and ``rejected``.

        ``bits`` is the cross-entropy per symbol, and ``score`` is the top language's normalized tempered likelihood.
        Ties are broken by name, ascending. A text that fits even the top language poorly keeps that prediction but is
        ``rejected``. Null texts and texts without letters are ``und``, score 0 and are rejected. An identifier with
        no models predicts ``und`` for every text and rejects only those that are null or have no letters.
        """
        predictions = docs.select("doc_id", self._verdict(docs).alias("verdict"))
        return predictions.select("doc_id", "verdict.*").drop("leeway")

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Filter out rejected rows, preserving all columns."""
        return docs.where(~self._verdict(docs)["rejected"])

    def _verdict(self, docs: DataFrame) -> Column:
        spark = docs.sparkSession
        schema = "struct<lang_pred: string, score: double, bits: double, leeway: double, rejected: boolean>"
        return tasks.map_column(
            spark,
            _valid_utf8_text(),
            partial(_predict_languages, shared=spark.sparkContext.broadcast(self)),
            schema,
        )


def train_identifier(
    labelled_docs: DataFrame, config: TrainingConfig | None = None
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``. Rows with no label or no letters are ignored; duplicate rows all count."""
    config = config or TrainingConfig()
    # Assign folds by text hash so that duplicates of a calibration text do not leak into the training split.
    is_held_out = pmod(xxhash64("text"), lit(config.calibration_folds)) == 0
    examples = labelled_docs.where(col("lang").isNotNull()).select(
        col("lang").cast("string"),
        _valid_utf8_text().alias("text"),
        is_held_out.alias("unseen"),
    )
    with ScratchFolder(labelled_docs.sparkSession) as scratch:
        counts = _top_ngrams(examples, config.max_grams, scratch)
        uncalibrated = LanguageIdentifier(_fit(counts, "seen_count"), {}, 0.0)
        scores = (
            examples.where("unseen")
            .select(uncalibrated._verdict(examples).alias("verdict"))
            .select("verdict.*")
        )
        baseline_bits, margin_bits = _calibrate(
            tasks.store(scores.where("bits IS NOT NULL"), scratch), config
        )
    return LanguageIdentifier(_fit(counts, "count"), baseline_bits, margin_bits)


def _valid_utf8_text() -> Column:
    return make_valid_utf8(col("text").cast("string"))


def _top_ngrams(
    examples: DataFrame, max_grams: int, scratch: ScratchFolder
) -> pa.Table:
    """Return up to ``max_grams`` top n-grams. A histogram-based cutoff avoids sorting a whole language in one task."""
    partial_counts = tasks.map_batches(
        examples,
        _count_ngrams,
        "lang string, unseen boolean, gram bigint, count bigint",
    )
    counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count"),
        F.sum(when(col("unseen"), 0).otherwise(col("count"))).alias("seen_count"),
    )
    bucket = 16 * floor(8 * log2("count")) + pmod(xxhash64("gram"), lit(16))
    counts = tasks.store(counts.withColumn("tier", bucket), scratch)
    per_language_limit = max_grams // max(counts.select("lang").distinct().count(), 1)
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("tier"))
    )
    histogram = (
        counts.groupBy("lang", "tier")
        .count()
        .select("lang", "tier", cumulative_count.alias("so_far"))
    )
    return (
        join_aggregate(
            counts,
            histogram.where(col("so_far") <= per_language_limit),
            ["lang", "tier"],
        )
        .drop("tier", "so_far")
        .toArrow()
    )


def _fit(counts: pa.Table, count_col: str) -> dict[str, CharacterModel]:
    models = {}
    for language in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(
            (pc.field("lang") == language) & (pc.field(count_col) > 0)
        )
        models[language] = CharacterModel.fit(
            lang_counts["gram"].to_numpy().view(np.uint64),
            lang_counts[count_col].to_numpy(),
        )
    return models


def _calibrate(
    scores: DataFrame, config: TrainingConfig
) -> tuple[dict[str, float], float]:
    """Compute baselines and the rejection margin. Rounding to 0.01 bits bounds the state of the exact percentiles."""
    medians = scores.groupBy("lang_pred").agg(median(F.round("bits", 2)))
    baseline_bits = dict(medians.collect())
    baseline_map = create_map(
        *(lit(part) for entry in baseline_bits.items() for part in entry)
    ).cast("map<string, double>")
    excess = F.round((col("bits") - baseline_map[col("lang_pred")]) / col("leeway"), 2)
    margin = scores.agg(percentile(excess, 1 - config.false_rejections)).first()[0]
    return baseline_bits, max(margin or 0.0, config.min_margin_bits)


def _count_ngrams(batches: Batches) -> Batches:
    def iter_partial_counts() -> Batches:
        for batch in tasks.split_batches(batches, limit=_SCORING_BYTES):
            for group in (
                pa.table(batch)
                .group_by(["lang", "unseen"], use_threads=False)
                .aggregate([])
                .to_pylist()
            ):
                in_group = pc.and_(
                    pc.equal(batch["lang"], group["lang"]),
                    pc.equal(batch["unseen"], group["unseen"]),
                )
                ngrams, _ = character_ngrams(batch["text"].filter(in_group))
                distinct, counts = pc.value_counts(ngrams.view(np.int64)).flatten()
                group_cols = {
                    name: pa.repeat(value, len(distinct))
                    for name, value in group.items()
                }
                yield pa.record_batch({**group_cols, "gram": distinct, "count": counts})

    keys = ["lang", "unseen", "gram"]
    for batch in tasks.coalesce_batches(iter_partial_counts(), _COUNTING_BYTES):
        sums = (
            pa.table(batch)
            .group_by(keys, use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from sums.select([*keys, "count_sum"]).rename_columns(
            [*keys, "count"]
        ).to_batches()


def _predict_languages(texts: pa.Array, shared: Broadcast) -> pa.StructArray:
    batches = tasks.split_batches(
        [pa.record_batch({"text": texts})], limit=_SCORING_BYTES
    )
    return pa.concat_batches(
        [_predict_batch(batch["text"], shared.value) for batch in batches]
    ).to_struct_array()


def _predict_batch(texts: pa.Array, identifier: LanguageIdentifier) -> pa.RecordBatch:
    models = identifier.models or {UNDETERMINED: CharacterModel([])}
    ngrams, offsets = character_ngrams(texts)
    encoded = pa.array(ngrams).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy().astype(np.intp)
    has_no_letters = np.diff(offsets) == 0
    n_symbols = np.maximum(np.diff(offsets), 1)
    total_bits = [
        row_sums(model.bits(distinct).take(indices), offsets, np.float64)
        for model in models.values()
    ]
    entropies = np.array(total_bits) / n_symbols
    best_indices = entropies.argmin(axis=0)
    bits = entropies.min(axis=0)
    baseline_bits = np.array(
        [identifier.usual_bits.get(language, SYMBOL_BITS) for language in models]
    )[best_indices]
    margin_scale = np.sqrt(1 + MIN_STABLE_SYMBOLS / n_symbols)
    confidence = bool(identifier.models) / np.exp2(
        (bits - entropies) * np.sqrt(n_symbols)
    ).sum(axis=0)
    return pa.record_batch(
        {
            "lang_pred": pa.array([*models, UNDETERMINED]).take(
                np.where(has_no_letters, len(models), best_indices)
            ),
            "score": np.where(has_no_letters, 0, confidence),
            "bits": pa.array(bits, mask=has_no_letters),
            "leeway": margin_scale,
            "rejected": has_no_letters
            | (bits - baseline_bits > identifier.margin_bits * margin_scale),
        }
    )
