"""Mix sources to target weights, using DataFrame functions only.

Each source gets a token budget and is repeated for as many full epochs as fit in that budget. To fill the remainder,
its documents are ordered by hash and taken until their cumulative size reaches exactly the remaining token count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    nanvl,
    regexp_extract_all,
    shiftright,
    struct,
    to_json,
    try_mod,
    when,
    xxhash64,
)

from txrisk.llm.text import NOT_SPACE, SPACE, word_count
from txrisk.operators.skew import salted_join
from txrisk.session import materialize

MAX_EPOCHS = 3
# Each source is partitioned into at least 2 ** RANGE_BITS key ranges for sorting. The value does not affect results.
RANGE_BITS = 10
# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
ROW_NUMBER_BITS = 33


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, ordering names by code point with nulls last."""
    sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    row_id = col("place")
    numbered = materialize(
        sources.withColumn("place", monotonically_increasing_id())
    ).select(
        "source",
        shiftright(row_id, ROW_NUMBER_BITS).alias("part"),
        (row_id % 2**ROW_NUMBER_BITS).alias("number"),
    )
    # The global window processes only one row per partition, regardless of the number of sources.
    counts = numbered.groupBy("part").count()
    offsets = counts.select(
        "part",
        (F.sum("count").over(Window.orderBy("part")) - col("count")).alias("earlier"),
    )
    cycle_idx = ((col("earlier") + col("number")) % len(cycle)).cast("int")
    weight = get(lit([float(value) for value in cycle]), cycle_idx)
    return numbered.join(broadcast(offsets), "part").select(
        "source", weight.alias("weight")
    )


def allocate_tokens(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many tokens to sample from each row of ``docs``, which has ``doc_id``, ``source`` and ``size``.

    A budget of ``share`` times the total token count is split by ``weights`` (``source``, ``weight``). Each source is
    capped at ``max_epochs`` times its size, and any excess is redistributed to the other sources by weight.

    Adds ``source_size``, ``target`` and ``taken``. Per source, ``taken`` sums to the rounded target. A null source is
    its own group, a source without a positive weight gets no tokens, and a null size is treated as 0. Duplicate rows
    are counted separately. The result is deterministic for a given ``seed``, regardless of partitioning.
    """
    sort_key = xxhash64(lit(seed), "doc_id")
    range_bits = max(
        RANGE_BITS,
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length(),
    )
    keyed = materialize(
        docs.select(
            struct("*").alias("row"),
            _source_key(),
            coalesce(col("size").cast("long"), lit(0)).alias("size"),
            sort_key.alias("key"),
            shiftright(sort_key, 64 - range_bits).alias("range"),
        )
    )
    ranges = materialize(_range_offsets(keyed))
    targets = _compute_token_targets(
        ranges.select("source", "source_size").distinct(), weights, share, max_epochs
    )
    joined = salted_join(keyed, ranges.join(targets, "source"), ["source", "range"])

    content = [
        to_json(col("row").dropFields("text")),
        *(["row.text"] if "text" in docs.columns else []),
    ]
    tiebreakers = ["row.doc_id", "size", xxhash64(*content)]
    window = (
        Window.partitionBy("source", "range")
        .orderBy("key", *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    size = col("size")
    source_size = col("source_size")
    budget = F.round("target").cast("long")
    offset = col("before_range") + F.sum("size").over(window) - size
    epochs = call_function("div", budget, greatest(source_size, lit(1)))
    remainder = try_mod(budget, source_size)
    allocation = epochs * size + least(size, greatest(remainder - offset, lit(0)))
    row = (
        col("row")
        .withField("source_size", source_size)
        .withField("target", col("target"))
    )
    row = row.withField("taken", col("taken"))
    return (
        joined.withColumn("taken", allocation).select(row.alias("row")).select("row.*")
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Build the mixed corpus, repeating each row, with all its columns, once per epoch from :func:`allocate_tokens`.

    Sizes are measured in words. At most one copy per source is truncated at a word boundary to meet the budget, and
    its ``n_chars`` is updated if that column exists. Documents without words have size 0 and are dropped.
    """
    packed = docs.select(
        "doc_id", "source", "text", struct("*").withField("text", lit("")).alias("rest")
    )
    allocated = allocate_tokens(
        packed.withColumn("size", word_count("text")), weights, share, max_epochs, seed
    )
    copies = allocated.filter("taken > 0").withColumn(
        "epoch", explode(expr("sequence(0, (taken - 1) div size)"))
    )
    words_left = col("taken") - col("epoch") * col("size")
    is_truncated = words_left < col("size")
    copies = copies.withColumn(
        "text",
        when(is_truncated, _truncate_words("text", words_left)).otherwise(col("text")),
    )
    row = col("rest").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_truncated, length("text")).otherwise(col("rest.n_chars"))
        )
    return copies.select(row.alias("row")).select("row.*")


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct("source").alias("source")


def _range_offsets(keyed: DataFrame) -> DataFrame:
    """Compute each key range's token offset within its source. The window runs over range totals, not documents."""
    source_window = Window.partitionBy("source")
    totals = keyed.groupBy("source", "range").agg(F.sum("size").alias("size"))
    return totals.select(
        "source",
        "range",
        (F.sum("size").over(source_window.orderBy("range")) - col("size")).alias(
            "before_range"
        ),
        F.sum("size").over(source_window).alias("source_size"),
    )


def _compute_token_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: raise the tokens per unit of weight until no further source hits its cap."""
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources = materialize(sizes.join(source_weights, "source", "left"))
    weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * scale
        total_tokens, num_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.select("source", least(cap, weight * scale).alias("target"))
        scale = (share * total_tokens - (capped_tokens or 0.0)) / uncapped_weight
        prev_num_capped = num_capped


def _truncate_words(text_col: str, max_words: Column) -> Column:
    spaced_words = regexp_extract_all(text_col, lit(rf"\G{SPACE}*+{NOT_SPACE}+"), 0)
    return array_join(F.slice(spaced_words, 1, max_words.cast("int")), "")
