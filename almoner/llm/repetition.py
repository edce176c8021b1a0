"""Quality filters based on the fraction of each text covered by repeated n-grams and lines.

Rolling hashes find candidate repeats for each n-gram length, and a word-by-word comparison verifies them. Each text
is evaluated independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from almoner.llm import tasks
from almoner.llm.arrays import (
    find_first_occurrences,
    splitmix64,
    lengths_to_offsets,
    row_sums,
)
from almoner.llm.words import TokenizedTexts

SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the maximum repetition allowed in a text, as percentages.

    The base rules require at least ``min_words`` words and limit the share of words in repeated windows of
    ``window_words``. The character thresholds cover duplicate lines, the n-gram with the highest coverage, and all
    duplicate n-grams. Their defaults follow Rae et al., "Scaling Language Models" (2021).
    """

    min_words: int = 20
    window_words: int = 8
    repeat_words: int = 30
    symbols_per_word: int = 10
    duplicate_lines: int = 20
    top_ngram: Mapping[int, int] = field(default_factory=lambda: {2: 20, 3: 18, 4: 16})
    duplicate_ngrams: Mapping[int, int] = field(
        default_factory=lambda: {5: 15, 6: 14, 7: 13, 8: 12, 9: 11, 10: 10}
    )

    def character_limits(self) -> dict[str, int]:
        """Return the threshold for each character-based metric."""
        return {
            "dup_line_chars": self.duplicate_lines,
            **{
                f"top_{width}gram_chars": limit
                for width, limit in self.top_ngram.items()
            },
            **{
                f"dup_{width}gram_chars": limit
                for width, limit in self.duplicate_ngrams.items()
            },
        }

    def measures(self) -> list[str]:
        """Return the names of all metrics required by the rules."""
        return [
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            *self.character_limits(),
        ]


def repetition_report(
    docs: DataFrame, rules: RepetitionRules | None = None
) -> DataFrame:
    """Return ``doc_id``, the metrics, ``base_failed``, ``failed_rules`` and ``kept`` for each input row.

    Characters are counted as code points within words. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line. ``n_repeat_words`` and ``top_*`` include every occurrence of a repeat; ``dup_*`` exclude the first.
    Null, empty or blank text scores 0 on every metric and fails the minimum word count.
    """
    rules = rules or RepetitionRules()
    return _apply_rules(docs, col("doc_id"), rules).select(
        col("row").alias("doc_id"),
        *rules.measures(),
        "base_failed",
        "failed_rules",
        "kept",
    )


def drop_repetitive(docs: DataFrame, rules: RepetitionRules | None = None) -> DataFrame:
    """Return the rows that pass every rule, preserving all columns."""
    return (
        _apply_rules(docs, struct("*"), rules or RepetitionRules())
        .where("kept")
        .select("row.*")
    )


def _apply_rules(
    docs: DataFrame, passthrough_col: Column, rules: RepetitionRules
) -> DataFrame:
    schema = f"struct<{', '.join(f'{name}: bigint' for name in rules.measures())}>"
    metrics = tasks.map_column(
        docs.sparkSession,
        col("text").cast("string"),
        partial(_compute_metrics, rules=rules),
        schema,
    )

    def exceeds_threshold(numerator: str, percent: int, denominator: str) -> Column:
        return 100 * col(numerator) > percent * col(denominator)

    violations = {
        "n_words": col("n_words") < rules.min_words,
        "n_repeat_words": exceeds_threshold(
            "n_repeat_words", rules.repeat_words, "n_words"
        ),
        "n_symbols": exceeds_threshold("n_symbols", rules.symbols_per_word, "n_words"),
        **{
            name: exceeds_threshold(name, limit, "word_chars")
            for name, limit in rules.character_limits().items()
        },
    }
    return (
        docs.select(passthrough_col.alias("row"), metrics.alias("measures"))
        .select("row", "measures.*")
        .withColumn("base_failed", violations["n_words"] | violations["n_repeat_words"])
        .withColumn(
            "failed_rules",
            concat_ws(
                ",", *(when(condition, name) for name, condition in violations.items())
            ),
        )
        .withColumn("kept", col("failed_rules") == "")
    )


def _compute_metrics(texts: pa.Array, rules: RepetitionRules) -> pa.StructArray:
    metric_batches = []
    for batch in tasks.split_batches([pa.record_batch({"text": texts})]):
        words = TokenizedTexts.of(batch["text"])
        char_offsets = lengths_to_offsets(words.code_points())
        metrics = {
            "n_words": words.counts,
            "word_chars": np.diff(char_offsets[words.bounds]),
            "n_symbols": row_sums(
                _IS_SYMBOL.take(words.data), words.offsets[words.bounds]
            ),
            **_line_metrics(batch["text"]),
            **_ngram_metrics(words, char_offsets, rules),
        }
        metric_batches.append(
            pa.record_batch(
                {name: metrics[name].astype(np.int64) for name in rules.measures()}
            )
        )
    return pa.concat_batches(metric_batches).to_struct_array()


def _line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    text_idx = lines_per_text.value_parent_indices().to_numpy()
    keys = text_idx * len(lines) + lines.dictionary_encode().indices.to_numpy()
    first_idx = find_first_occurrences(
        splitmix64(keys), lambda left, right: keys[left] == keys[right]
    )
    duplicate_idx = np.flatnonzero(first_idx < np.arange(len(lines)))
    words = TokenizedTexts.of(lines.take(duplicate_idx))
    return {
        "n_dup_lines": np.bincount(
            text_idx[duplicate_idx], words.counts > 0, len(texts)
        ),
        "dup_line_chars": np.bincount(
            text_idx[duplicate_idx],
            row_sums(words.code_points(), words.bounds),
            len(texts),
        ),
    }


def _ngram_metrics(
    words: TokenizedTexts, char_offsets: np.ndarray, rules: RepetitionRules
) -> dict[str, np.ndarray]:
    """Compute the n-gram repetition metrics for each text.

    An n-gram can only repeat if its prefix does, so each width checks only positions that repeated at the previous one.
    """
    metrics = {}
    n_texts = len(words.counts)
    starts = np.arange(len(words))
    for width in sorted(
        {rules.window_words, *rules.top_ngram, *rules.duplicate_ngrams}
    ):
        starts = starts[starts + width <= words.bounds[1:][words.texts[starts]]]
        first_idx = words.first_equal_windows(starts, width, within_text=True)
        repeated_idx = np.flatnonzero(
            np.bincount(first_idx, minlength=len(first_idx))[first_idx] > 1
        )
        first_starts = starts[first_idx[repeated_idx]]
        starts = starts[repeated_idx]
        if width == rules.window_words:
            metrics["n_repeat_words"] = np.bincount(
                words.texts[starts],
                _non_overlapping_stops(starts, width) - starts,
                n_texts,
            )
        if width in rules.duplicate_ngrams:
            duplicate_starts = starts[first_starts < starts]
            char_counts = (
                char_offsets[_non_overlapping_stops(duplicate_starts, width)]
                - char_offsets[duplicate_starts]
            )
            metrics[f"dup_{width}gram_chars"] = np.bincount(
                words.texts[duplicate_starts], char_counts, n_texts
            )
        if width in rules.top_ngram:
            # Shift each n-gram's occurrences into a disjoint range so that other n-grams cannot truncate them.
            shifted = np.sort(first_starts * (len(words) + 1) + starts)
            ngram_ids, start = np.divmod(shifted, len(words) + 1)
            char_counts = (
                char_offsets[start + _non_overlapping_stops(shifted, width) - shifted]
                - char_offsets[start]
            )
            max_chars = metrics[f"top_{width}gram_chars"] = np.zeros(n_texts)
            np.maximum.at(
                max_chars,
                words.texts[ngram_ids],
                np.bincount(ngram_ids, char_counts)[ngram_ids],
            )
    return metrics


def _non_overlapping_stops(starts: np.ndarray, width: int) -> np.ndarray:
    """Return window ends for ascending ``starts``, clipped to the next start so that no word is counted twice."""
    stops = starts + width
    stops[:-1] = np.minimum(stops[:-1], starts[1:])
    return stops
