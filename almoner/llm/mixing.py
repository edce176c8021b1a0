"""Sample documents from multiple sources by target weight into shuffled shards.

Each source's documents are concatenated in pseudo-random order and repeated as needed to reach its target. That stream
is split into blocks of words, a splitting tree assigns the blocks to shards, and each shard is shuffled locally.
Documents are never split: each belongs to the block where it starts. The few that are long relative to their source
are placed first or last, so the stream is truncated among short documents and ends close to the target.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from almoner.llm import tasks
from almoner.llm.splitting_tree import MAX_BLOCKS, assign_blocks_to_shards
from almoner.llm.words import WORD_PATTERN
from almoner.operators.dedup import earliest_by_key
from almoner.operators.joins import join_aggregate
from almoner.operators.ordering import OrderedGroups
from almoner.storage.scratch import ScratchFolder

_ROWS_PER_SLICE = 2**16
_MIN_SLICES = 256

# Number of documents past the cutoff considered for filling the remaining gap to a source's target.
_GAP_CANDIDATES = 64

# A document is long if it exceeds this fraction of its source's words, so each source has fewer than 256 of them.
_LONG_DOC_FRACTION = 1 / 256


@dataclass(frozen=True)
class Mixture:
    """Configuration for a weighted mixture of sources.

    ``weights`` maps source names to weights; unlisted sources get 0. A sequence is instead cycled over the sources
    sorted by name, nulls last. The total target is ``budget`` times the corpus word count. Each source is capped at
    ``max_epochs`` epochs, and any shortfall is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 2
    block_words: int = 2**12
    shard_words: int = 2**22
    seed: int = 0


def plan_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and per-copy ``shards`` for each input row.

    Sizes are in words. A source's sampled word count is within half a document of its target. The plan depends only on
    the rows and the seed, not on row order or partitioning. Rows with a null source form one source. Null texts and
    texts without words are never sampled. Rows with duplicate or null ids are sampled like any other.
    """
    return _build_plan(docs, mixture).drop("key")


def mix_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per copy sampled by ``plan_mixture``, with all columns, ordered by shard and shuffled within."""
    exploded_shards = posexplode("shards").alias("copy", "shard")
    copies = _build_plan(docs, mixture).select(
        tasks.sortable_id().alias("id"), "key", exploded_shards
    )
    rows = docs.select(
        struct("*").alias("row"),
        tasks.sortable_id().alias("id"),
        _row_key().alias("key"),
    )
    mixed = earliest_by_key(rows, ["id", "key"], ["id"]).join(copies, ["id", "key"])
    return mixed.orderBy("shard", xxhash64("key", "copy", lit(mixture.seed))).select(
        "row.*"
    )


def compute_source_targets(
    sizes: DataFrame, mixture: Mixture, scratch: ScratchFolder
) -> DataFrame:
    """Compute a zero-based ``source_no``, ``n_rows``, ``source_size`` and ``target`` per ``source`` from row sizes."""
    totals = sizes.groupBy("source").agg(
        count("*").alias("n_rows"), F.sum("size").alias("source_size")
    )
    totals = totals.withColumns({"corpus": lit(0), "is_null": col("source").isNull()})
    ranked = (
        OrderedGroups.of(totals, ["corpus"], ["is_null", "source"], scratch)
        .with_rank("rank")
        .rows
    )
    numbered = ranked.select(
        "source", "n_rows", "source_size", (col("rank") - 1).alias("source_no")
    )
    sources = tasks.store(
        numbered.withColumn("weight", _source_weight(mixture.weights).cast("double")),
        scratch,
    )

    capacity = (col("source_size") * mixture.max_epochs).cast("double")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight > capacity
        n_capped, capped_words, uncapped_weight, corpus_size = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(38,18)"))),
            F.sum("source_size"),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, capacity)
            ).drop("weight")
        next_words_per_weight = (mixture.budget * corpus_size - capped_words) / float(
            uncapped_weight
        )
        words_per_weight = max(words_per_weight, next_words_per_weight)
        prev_n_capped = n_capped


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    return lit([float(weight) for weight in weights])[
        (col("source_no") % len(weights)).cast("int")
    ]


def _row_key() -> Column:
    """Hash the entire row to distinguish rows that share an id."""
    return xxhash64(
        "text", to_json(struct("*").dropFields("text"), {"timeZone": "UTC"})
    )


def _build_plan(docs: DataFrame, mixture: Mixture) -> DataFrame:
    with ScratchFolder(docs.sparkSession) as scratch:
        sizes = docs.select(
            "doc_id",
            "source",
            zeroifnull(regexp_count("text", lit(WORD_PATTERN)))
            .cast("long")
            .alias("size"),
            xxhash64("doc_id", "text", lit(mixture.seed)).alias("lot"),
            _row_key().alias("key"),
            monotonically_increasing_id().alias("row"),
        )
        sizes = tasks.store(sizes, scratch)
        sources = compute_source_targets(sizes, mixture, scratch)
        rows = tasks.store(
            _with_copy_counts(
                tasks.store(_with_start_offsets(sizes, sources, scratch), scratch)
            ),
            scratch,
        )
        shards = coalesce("shards", array().cast("array<bigint>"))
        plan = rows.join(
            _assign_copy_shards(rows, sources, mixture), "row", "left"
        ).withColumn("shards", shards)
        sampled_words = (col("size") * size("shards")).alias("taken")
        return tasks.store(
            plan.select(
                "doc_id",
                "size",
                "source_size",
                "target",
                sampled_words,
                "shards",
                "key",
            )
        )


def _with_start_offsets(
    sizes: DataFrame, sources: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Add each row's ``start`` offset in its source's stream, summing per slice so no task handles a whole source."""
    n_slices = greatest(F.ceil(col("n_rows") / _ROWS_PER_SLICE), lit(_MIN_SLICES))
    is_long = col("size") > _LONG_DOC_FRACTION * col("source_size")
    leading_rows = _select_long_rows(
        join_aggregate(sizes, sources, ["source"]).where(is_long)
    )
    rows = join_aggregate(
        sizes,
        tasks.store(sources.join(leading_rows, "source_no", "left"), scratch),
        ["source"],
    )
    boundary_slice = when(array_contains("leading", col("row")), -1).otherwise(n_slices)
    rows = rows.withColumn(
        "slice", when(is_long, boundary_slice).otherwise(pmod("lot", n_slices))
    ).drop("leading")
    slice_keys = ["source_no", "slice"]
    totals = rows.groupBy(*slice_keys).agg(F.sum("size").alias("size"))
    slice_offset = F.sum("size").over(
        Window.partitionBy("source_no").orderBy("slice")
    ) - col("size")
    local_offset = F.sum("size").over(
        Window.partitionBy(*slice_keys).orderBy("lot", "key", "row")
    ) - col("size")
    with_offsets = rows.join(
        totals.select(*slice_keys, slice_offset.alias("before")), slice_keys
    )
    return with_offsets.withColumn("start", col("before") + local_offset).drop(
        "source", "slice", "before", "lot"
    )


def _select_long_rows(long_rows: DataFrame) -> DataFrame:
    """Select the long rows for each source's final partial epoch, longest first, carrying rounding error forward."""

    def add_if_under_quota(acc: Column, entry: Column) -> Column:
        deficit = acc["owed"] + col("share") * entry["size"]
        updated = make_accumulator(
            deficit - entry["size"], array_append(acc["rows"], entry["row"])
        )
        return when(2 * deficit >= entry["size"], updated).otherwise(
            make_accumulator(deficit, acc["rows"])
        )

    def make_accumulator(deficit: Column, rows: Column) -> Column:
        return struct(deficit.alias("owed"), rows.alias("rows"))

    epoch_fraction = (try_divide("target", "source_size") % 1).alias("share")
    longest_first = sort_array(
        collect_list(struct("size", "lot", "key", "row")), asc=False
    ).alias("queue")
    selected = aggregate(
        "queue",
        make_accumulator(lit(0.0), array().cast("array<bigint>")),
        add_if_under_quota,
    )
    return (
        long_rows.groupBy("source_no", epoch_fraction)
        .agg(longest_first)
        .select("source_no", selected["rows"].alias("leading"))
    )


def _with_copy_counts(rows: DataFrame) -> DataFrame:
    """Add each row's copy count: one per full epoch of its source, plus one if selected for the final partial epoch."""
    full_epochs = zeroifnull(floor(try_divide("target", "source_size")))
    rows = rows.withColumn(
        "room", col("target") - full_epochs * col("source_size") - col("start")
    )
    fits = col("size") <= col("room")
    fillers = _select_gap_fillers(rows.where(~fits & (col("size") > 0))).withColumn(
        "fills_gap", lit(True)
    )
    copies = when(
        col("size") > 0, full_epochs + (fits | col("fills_gap").isNotNull()).cast("int")
    ).otherwise(0)
    return (
        rows.join(fillers, "row", "left")
        .withColumn("copies", copies)
        .drop("room", "fills_gap")
    )


def _select_gap_fillers(unselected: DataFrame) -> DataFrame:
    """Select each source's next document or the later ones that still fit, whichever gets closer to the target."""
    rank = row_number().over(Window.partitionBy("source_no").orderBy("start"))
    candidates = unselected.withColumn("place", rank).where(
        col("place") <= _GAP_CANDIDATES
    )
    queue = sort_array(collect_list(struct("place", "row", "size", "room"))).alias(
        "queue"
    )
    first = col("queue")[0]

    def add_if_fits(acc: Column, entry: Column) -> Column:
        rows = array_append(acc["rows"], entry["row"])
        updated = struct((acc["gap"] - entry["size"]).alias("gap"), rows.alias("rows"))
        return when(entry["size"] <= acc["gap"], updated).otherwise(acc)

    initial = struct(
        first["room"].alias("gap"), array().cast("array<bigint>").alias("rows")
    )
    filled = (
        candidates.groupBy("source_no")
        .agg(queue)
        .withColumn("fill", aggregate("queue", initial, add_if_fits))
    )
    overshoot_is_closer = first["size"] - first["room"] < col("fill.gap")
    selected = when(overshoot_is_closer, array(first["row"])).otherwise(
        col("fill.rows")
    )
    return filled.select(explode(selected).alias("row"))


def _assign_copy_shards(
    rows: DataFrame, sources: DataFrame, mixture: Mixture
) -> DataFrame:
    total_words = sources.agg(F.sum(F.ceil("target"))).first()[0] or 0
    block_words = max(mixture.block_words, ceil(2 * total_words / MAX_BLOCKS))
    quota = F.ceil(col("target") / block_words)
    blocks = assign_blocks_to_shards(
        sources.withColumn("quota", quota),
        max(ceil(total_words / mixture.shard_words), 1),
        mixture.seed,
    )
    copies = rows.where(col("copies") > 0).withColumn(
        "epoch", explode(sequence(lit(0), col("copies") - 1))
    )
    block = least(
        floor((col("epoch") * col("source_size") + col("start")) / block_words),
        quota - 1,
    )
    assignments = copies.select("row", "source_no", block.alias("block")).join(
        blocks, ["source_no", "block"]
    )
    return assignments.groupBy("row").agg(
        sort_array(collect_list("shard")).alias("shards")
    )
