"""Per-card history in Spark's state store, one state row per card, so micro-batch cost scales with the cards updated.

A hot card, one with too many rows for a single task, is evicted from the store. Skew is detected on the map side,
before any shuffle, or when the card's history grows too large. Its rows are then salted across all tasks and passed
through without features, and its history is spilled once. :mod:`txrisk.streaming.card_state` handles it from then on.

Each state row accessed costs a Python call, which far outweighs processing a card's few rows. Jobs whose micro-batches
touch most cards anyway, such as when processing a backlog, can therefore share each state row among a group of cards.
Rows then go through the shuffle and the store in bundles, which avoids per-row overhead in both Spark and Python.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    concat,
    from_json,
    lit,
    pmod,
    posexplode,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, ByteType, StructType

from txrisk.functions.reuse import with_pushdown_barrier
from txrisk.operators.arrival import STATE_RETENTION_US
from txrisk.operators.features import (
    SPEND_COMPONENTS,
    travel_columns,
    is_usable,
    spend_columns,
    spend_components,
)
from txrisk.operators.recall import recall, compute_card_window_sums
from txrisk.operators.skew import HOT_KEY_THRESHOLD_SLICES, get_rows_per_slice
from txrisk.schemas import (
    BINARY,
    BOOLEAN,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from txrisk.streaming.bundles import MAX_STRING_OPTIONS, BundleCodec
from txrisk.streaming.runner import OutOfOrderError, StreamOptions, state_partitions

# History rows, which only restore a card's state, sort before live rows. The card's last position is last among them.
REMEMBERED, LAST_REMEMBERED, LIVE, SUMMONS = range(4)
ORDER = ("_role", "_turn", "seq")

# Row outcomes: enriched with features, passed through, or spilled from the history of an evicted card.
SERVED, PASSED, HANDED_OVER = range(3)

# A card is hot in an input slice if its row count exceeds the share of HOT_KEY_THRESHOLD_SLICES tasks. The task count
# is clamped to [MIN_TASKS, MAX_TASKS]; without the cap, a short burst would qualify. A hot card's first row in the
# slice triggers a spill request (SUMMONS).
MIN_TASKS = 16
MAX_TASKS = 2_000
ORDINARY, BUSY, FIRST_BUSY = range(3)

# Python incurs serialization overhead for each input column of each card, and for each element of an output array.
#   Input: one binary value. Its PACKED_DTYPE header holds the ORDER columns and the event time, then the FLOAT_FIELDS
#   and SPEND_COMPONENTS. The rest is the row as JSON, which only the JVM parses.
#   Output: the outcome, the previous transaction's INT_FIELDS and FLOAT_FIELDS, the SPEND_COMPONENTS sums, and the JSON.
FLOAT_FIELDS = ("location_latitude", "location_longitude", "amount")
INT_FIELDS = (*ORDER, "at")
PACKED_DTYPE = np.dtype(
    [
        ("counters", np.int64, len(INT_FIELDS)),
        ("measures", float, len(FLOAT_FIELDS) + len(SPEND_COMPONENTS)),
    ]
)
SKEW_TAGGED_SCHEMA = build_schema(busyness=ByteType(), numbers=BINARY)
OUTPUT_SCHEMA = build_schema(
    outcome=LONG,
    **{f"previous_{name}": LONG for name in INT_FIELDS},
    **{f"previous_{name}": DOUBLE for name in FLOAT_FIELDS},
    **dict.fromkeys(SPEND_COMPONENTS, DOUBLE),
    row=BINARY,
)
OUTPUT_COLUMNS = pd.Index(OUTPUT_SCHEMA.names)
STATE_SCHEMA = build_schema(
    counters=ArrayType(LONG), measures=ArrayType(DOUBLE), has_left=BOOLEAN
)
# The history row count of each card in a group (0 if evicted), and those rows as PACKED_DTYPE, ordered by card.
GROUP_STATE_SCHEMA = build_schema(
    cards=ArrayType(STRING), sizes=ArrayType(LONG), numbers=BINARY
)
# A group emits its rows as one Arrow batch of OUTPUT_SCHEMA, with a struct in place of the JSON.
OUTPUT_BATCH_SCHEMA = build_schema(batch=BINARY)
CARD_PREFIX = "card:"
GROUP_PREFIX = "group:"


def with_stateful_features(rows: DataFrame, options: StreamOptions) -> DataFrame:
    """Add ``_outcome``, plus ``prev_seq`` and the card features for rows whose outcome is ``SERVED``.

    ``rows`` must include the ``ORDER`` columns. History rows that are loaded into the state store are not returned.
    """
    timestamp_cols = [
        field.name for field in rows.schema.fields if field.dataType == TIMESTAMP
    ]
    micros_df = rows.withColumns({name: unix_micros(name) for name in timestamp_cols})
    apply_state = _apply_state_by_group if options.card_groups else _apply_state_by_card
    output_df = apply_state(micros_df, when(is_usable(), F.col("card_id")), options)

    outcome = F.col("outcome")
    previous = {
        name: F.col(f"previous_{name}") for name in (*INT_FIELDS, *FLOAT_FIELDS)
    }
    spilled_cols = {**previous, "event_ts": previous["at"]}

    def restore_column(name: str) -> Column:
        value = F.col("row")[name]
        if name in spilled_cols:
            value = when(outcome == HANDED_OVER, spilled_cols[name]).otherwise(value)
        return (timestamp_micros(value) if name in timestamp_cols else value).alias(
            name
        )

    aliases = {
        "at": "at",
        "seq": "seq",
        "location_latitude": "latitude",
        "location_longitude": "longitude",
    }
    travel = travel_columns(
        when(
            previous["_role"] >= 0,
            struct(*(previous[name].alias(field) for name, field in aliases.items())),
        )
    )
    spend = spend_columns(
        {component: F.col(component) for component in SPEND_COMPONENTS}
    )
    features = {
        "prev_seq": travel["prev_seq"],
        **spend,
        "impossible_travel": travel["impossible_travel"],
    }
    return output_df.select(
        *map(restore_column, rows.columns),
        *(
            when(outcome == SERVED, value).alias(name)
            for name, value in features.items()
        ),
        outcome.alias("_outcome"),
    )


def _apply_state_by_card(
    rows: DataFrame, card: Column, options: StreamOptions
) -> DataFrame:
    """Run the stateful operator with one state row per card, and parse ``row`` back into a struct."""
    keyed_df = _assign_state_keys(
        rows, card, state_partitions(rows.sparkSession, options)
    )
    output_df = _apply_with_state(
        keyed_df, _update_card_state, OUTPUT_SCHEMA, STATE_SCHEMA, options
    )
    return with_pushdown_barrier(
        output_df,
        "row",
        from_json(F.col("row").cast(STRING), rows.schema, MAX_STRING_OPTIONS),
    )


def _apply_state_by_group(
    rows: DataFrame, card: Column, options: StreamOptions
) -> DataFrame:
    """Run the stateful operator with one state row per card group. The output matches :func:`_apply_state_by_card`."""
    spark = rows.sparkSession
    num_partitions = state_partitions(rows.sparkSession, options)
    spend_df = rows.withColumns(spend_components())
    codec = BundleCodec(spend_df.schema)
    hashed_df = spend_df.select(
        *codec.flat_columns(),
        when(card.isNotNull(), xxhash64(card)).alias("_card"),
        pmod(xxhash64(*ORDER, "event_ts"), lit(num_partitions)).alias("_lane"),
    )
    bundle_fn = partial(
        _bundle_by_group,
        codec,
        options.card_groups,
        get_rows_per_slice(spark),
        _hot_key_threshold(spark, num_partitions),
    )
    bundles_df = hashed_df.mapInArrow(
        bundle_fn, build_schema(codec.bundle_schema, key=STRING)
    )
    serialized_df = _apply_with_state(
        bundles_df,
        partial(_update_group_state, codec),
        OUTPUT_BATCH_SCHEMA,
        GROUP_STATE_SCHEMA,
        options,
    )
    output_schema = build_schema(OUTPUT_SCHEMA[:-1], row=codec.flat_schema)
    output_df = serialized_df.mapInArrow(
        partial(_deserialize_batches, to_arrow_schema(output_schema)), output_schema
    )
    return output_df.withColumn("row", codec.restored(F.col("row")))


def _apply_with_state(
    keyed_df: DataFrame,
    update_fn: Callable,
    output_schema: StructType,
    state: StructType,
    options: StreamOptions,
) -> DataFrame:
    update_state = partial(
        update_fn,
        HOT_KEY_THRESHOLD_SLICES * get_rows_per_slice(keyed_df.sparkSession),
        options.check_order,
    )
    return keyed_df.groupBy("key").applyInPandasWithState(
        update_state, output_schema, state, "append", GroupStateTimeout.NoTimeout
    )


def _hot_key_threshold(spark: SparkSession, num_partitions: int) -> int:
    return (
        HOT_KEY_THRESHOLD_SLICES
        * get_rows_per_slice(spark)
        // min(max(num_partitions, MIN_TASKS), MAX_TASKS)
    )


def _coalesce_batches(
    batches: Iterator[pa.StructArray], size: int
) -> Iterator[pa.StructArray]:
    """Concatenate batches until they have at least ``size`` rows. The last result may be smaller."""
    buffered: list[pa.StructArray] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= size:
            yield pa.concat_arrays(buffered)
            buffered = []
    if buffered:
        yield pa.concat_arrays(buffered)


def _bundle_by_group(
    bundling: BundleCodec,
    groups: int,
    size: int,
    limit: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Key rows like :func:`_assign_state_keys`, but hash cards to ``groups`` keys and emit one bundle per key per slice."""
    for input_slice in _coalesce_batches(
        (batch.to_struct_array() for batch in batches), size
    ):
        rows = pa.RecordBatch.from_struct_array(input_slice)
        card_hashes = rows["_card"].fill_null(0).to_numpy()
        has_card = rows["_card"].is_valid().to_numpy(zero_copy_only=False)
        skew_tags = _classify_key_skew(card_hashes, limit).to_numpy()
        spill_indices = np.flatnonzero(has_card & (skew_tags == FIRST_BUSY))
        # Salt buckets are numbered after the card groups.
        buckets = np.where(
            has_card & (skew_tags == ORDINARY),
            card_hashes % groups,
            groups + rows["_lane"].to_numpy(),
        )
        buckets = np.append(buckets, card_hashes[spill_indices] % groups)
        order = np.argsort(buckets, kind="stable")
        sorted_rows = rows.take(np.append(np.arange(len(rows)), spill_indices)[order])
        roles = np.where(order < len(rows), sorted_rows["_role"].to_numpy(), SUMMONS)
        sorted_rows = sorted_rows.set_column(
            sorted_rows.schema.get_field_index("_role"), "_role", pa.array(roles)
        )
        starts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
        keys = [
            f"{GROUP_PREFIX}{bucket}" if bucket < groups else str(bucket - groups)
            for bucket in buckets[order[starts]].tolist()
        ]
        yield pa.record_batch(
            [*bundling.pack(sorted_rows, starts), pa.array(keys)],
            [*bundling.bundle_schema.names, "key"],
        )


def _deserialize_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            pa.ipc.read_record_batch(pa.py_buffer(serialized.as_py()), schema)
            for serialized in batch["batch"]
        )


def _assign_state_keys(rows: DataFrame, card: Column, num_partitions: int) -> DataFrame:
    """Serialize each row and key it by card. Rows with a null or hot card are salted across ``num_partitions`` keys."""
    slice_size = get_rows_per_slice(rows.sparkSession)
    threshold = _hot_key_threshold(rows.sparkSession, num_partitions)

    @arrow_udf(SKEW_TAGGED_SCHEMA)
    def tag_and_pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            _tag_skew_and_pack(input_slice, threshold)
            for input_slice in _coalesce_batches(batches, slice_size)
        )

    int_cols = [
        coalesce(F.col(name).cast("long"), lit(0)) for name in (*ORDER, "event_ts")
    ]
    float_cols = [
        when(card.isNotNull(), col).otherwise(0.0)
        for col in (*map(F.col, FLOAT_FIELDS), *spend_components().values())
    ]
    packed_df = rows.select(
        concat(lit(CARD_PREFIX), card).alias("card_key"),
        tag_and_pack(struct(xxhash64(card), *int_cols, *float_cols)).alias("marked"),
        pmod(xxhash64(*int_cols), lit(num_partitions)).cast("string").alias("lane"),
        to_json(struct("*")).cast("binary").alias("row"),
    )
    row_key = coalesce(
        when(F.col("marked.busyness") == ORDINARY, F.col("card_key")), "lane"
    )
    spill_key = when(F.col("marked.busyness") == FIRST_BUSY, F.col("card_key"))
    keyed_df = packed_df.select(
        "*",
        posexplode(array_compact(array(row_key, spill_key))).alias("is_summons", "key"),
    )
    spill_request = when(
        F.col("is_summons") == 1, lit(np.full(1, SUMMONS, PACKED_DTYPE).tobytes())
    )
    return keyed_df.select(
        "key", coalesce(spill_request, concat("marked.numbers", "row")).alias("packed")
    )


def _tag_skew_and_pack(rows: pa.StructArray, limit: int) -> pa.StructArray:
    """Tag each row's skew by its first field, the card hash, and pack the remaining fields as ``PACKED_DTYPE``."""
    card_hashes, *fields = (field.to_numpy().view(np.int64) for field in rows.flatten())
    buffers = [None, pa.py_buffer(np.column_stack(fields).tobytes())]
    headers = pa.Array.from_buffers(
        pa.binary(PACKED_DTYPE.itemsize), len(rows), buffers
    )
    return pa.StructArray.from_arrays(
        [_classify_key_skew(card_hashes, limit), headers.cast(pa.binary())],
        SKEW_TAGGED_SCHEMA.names,
    )


def _classify_key_skew(card_hashes: np.ndarray, limit: int) -> pa.Array:
    _, first_indices, inverse, counts = np.unique(
        card_hashes, return_index=True, return_inverse=True, return_counts=True
    )
    skew_tags = np.where(counts[inverse] > limit, BUSY, ORDINARY)
    skew_tags[first_indices[counts > limit]] = FIRST_BUSY
    return pa.array(skew_tags, pa.int8())


def _update_card_state(
    max_memory: int,
    check_order: bool,
    key: tuple[str],
    chunks: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Update one card's state and enrich its new rows from its history. Salted rows and evicted cards pass through."""
    if not key[0].startswith(CARD_PREFIX):
        yield from (
            _build_passthrough_output(chunk.to_numpy()[:, -1]) for chunk in chunks
        )
        return
    card = key[0].removeprefix(CARD_PREFIX)
    rows = np.concatenate([chunk.to_numpy()[:, -1] for chunk in chunks])
    headers = _numbers(rows)
    ints = headers["counters"]
    floats = headers["measures"]
    order = np.lexsort(ints.T[len(ORDER) - 1 :: -1])[
        : np.count_nonzero(ints[:, 0] != SUMMONS)
    ]
    history_ints, history_floats, is_evicted = state.getOption or ([], [], False)
    history_ints = np.array(history_ints, np.int64).reshape(-1, ints.shape[1])
    history_floats = np.array(history_floats, float).reshape(-1, floats.shape[1])

    if is_evicted or len(order) < len(rows) or len(history_ints) > max_memory:
        state.update(([], [], True))
        yield _build_passthrough_output(rows[order])
        if len(history_ints):
            yield _build_spill_output(card, history_ints, history_floats)
        return

    history_size = len(history_ints)
    ints = np.concatenate([history_ints, ints[order]])
    floats = np.concatenate([history_floats, floats[order]])
    if check_order and history_size:
        _check_order(card, ints[history_size - 1].tolist(), ints[history_size].tolist())
    sums, is_retained = compute_card_window_sums(
        ints[:, -1], STATE_RETENTION_US, floats[:, len(FLOAT_FIELDS) :]
    )
    state.update(
        (
            ints[is_retained].ravel().tolist(),
            floats[is_retained].ravel().tolist(),
            False,
        )
    )

    live_indices = history_size + np.flatnonzero(ints[history_size:, 0] == LIVE)
    if len(live_indices):
        previous_ints = np.where(live_indices[:, None] == 0, -1, ints[live_indices - 1])
        output_floats = np.concatenate(
            [floats[live_indices - 1, : len(FLOAT_FIELDS)], sums[live_indices]], axis=1
        )
        yield _build_output_frame(
            SERVED,
            previous_ints,
            output_floats,
            _texts(rows[order[live_indices - history_size]]),
        )


def _update_group_state(
    bundling: BundleCodec,
    max_memory: int,
    check_order: bool,
    key: tuple[str],
    chunks: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Apply the logic of :func:`_update_card_state` to all cards in a group in one vectorized pass."""
    if not key[0].startswith(GROUP_PREFIX):
        yield from (
            _build_passthrough_batch(bundling.unpack(chunk)) for chunk in chunks
        )
        return
    rows = bundling.unpack(pd.concat(chunks))
    incoming = np.empty(len(rows), PACKED_DTYPE)
    incoming["counters"] = np.column_stack(
        [rows[name].fill_null(0).to_numpy() for name in (*ORDER, "event_ts")]
    )
    incoming["measures"] = np.column_stack(
        [rows[name].to_numpy() for name in (*FLOAT_FIELDS, *SPEND_COMPONENTS)]
    )
    stored_cards, stored_sizes, history = state.getOption or ([], [], b"")
    encoded_cards = pa.concat_arrays(
        [pa.array(stored_cards, pa.string()), rows["card_id"].cast("string")]
    ).dictionary_encode()
    cards = encoded_cards.dictionary.to_pylist()
    incoming_codes = encoded_cards.indices.to_numpy()[len(stored_cards) :]
    sizes = np.array(stored_sizes, np.int64)
    history = np.frombuffer(history, PACKED_DTYPE)
    history_codes = np.repeat(np.arange(len(sizes)), sizes)

    is_evicted = np.zeros(len(cards), bool)
    is_evicted[: len(sizes)] = sizes == 0
    is_evicted[np.intersect1d(np.flatnonzero(sizes > max_memory), incoming_codes)] = (
        True
    )
    is_evicted[incoming_codes[incoming["counters"][:, 0] == SUMMONS]] = True
    if is_evicted.any():
        yield _build_passthrough_batch(
            rows.filter(
                is_evicted[incoming_codes] & (incoming["counters"][:, 0] != SUMMONS)
            )
        )
        for card_code in np.unique(history_codes[is_evicted[history_codes]]):
            card_history = history[history_codes == card_code]
            card_rows = bundling.rows(
                {"card_id": pa.repeat(cards[card_code].encode(), len(card_history))}
            )
            yield _build_output_batch(
                HANDED_OVER,
                _mark_as_history(card_history["counters"]),
                card_history["measures"],
                card_rows,
            )

    # Sort by card, with history before new rows, and drop evicted cards. History rows have an input index of -1.
    order = np.lexsort(incoming["counters"].T[len(ORDER) - 1 :: -1])
    card_codes = np.concatenate([history_codes, incoming_codes[order]])
    card_order = np.argsort(card_codes, kind="stable")
    card_order = card_order[~is_evicted[card_codes[card_order]]]
    card_codes = card_codes[card_order]
    input_indices = np.concatenate([np.full(len(history), -1), order])[card_order]
    merged = np.concatenate([history, incoming.take(order)]).take(card_order)
    ints = merged["counters"]
    floats = merged["measures"]
    is_card_start = np.diff(card_codes, prepend=-1) != 0
    if check_order:
        for first_new in 1 + np.flatnonzero(
            (input_indices[:-1] < 0) & (input_indices[1:] >= 0) & ~is_card_start[1:]
        ):
            _check_order(
                cards[card_codes[first_new]],
                ints[first_new - 1].tolist(),
                ints[first_new].tolist(),
            )
    sums, is_retained = recall(
        is_card_start, ints[:, -1], STATE_RETENTION_US, floats[:, len(FLOAT_FIELDS) :].T
    )
    sizes = np.bincount(card_codes[is_retained], minlength=len(cards))
    state.update((cards, sizes.tolist(), merged.compress(is_retained).tobytes()))

    live_indices = np.flatnonzero((input_indices >= 0) & (ints[:, 0] == LIVE))
    if len(live_indices):
        previous_ints = np.where(
            is_card_start[live_indices, None], -1, ints[live_indices - 1]
        )
        output_floats = np.column_stack(
            [
                floats[live_indices - 1, : len(FLOAT_FIELDS)],
                *(component[live_indices] for component in sums),
            ]
        )
        yield _build_output_batch(
            SERVED, previous_ints, output_floats, rows.take(input_indices[live_indices])
        )


def _check_order(
    card: str, last_stored: Sequence[int], first_new: Sequence[int]
) -> None:
    """Raise if a card's first new row sorts before its last stored row. Both are given as ``INT_FIELDS`` values."""
    if first_new[: len(ORDER)] < last_stored[: len(ORDER)]:
        raise OutOfOrderError(
            f"card {card} got seq {first_new[2]} after seq {last_stored[2]}"
        )


def _numbers(rows: np.ndarray) -> np.ndarray:
    return np.frombuffer(
        b"".join([row[: PACKED_DTYPE.itemsize] for row in rows]), PACKED_DTYPE
    )


def _texts(rows: np.ndarray) -> list[bytes]:
    return [row[PACKED_DTYPE.itemsize :] for row in rows]


def _build_passthrough_output(rows: np.ndarray) -> pd.DataFrame:
    return _build_output_frame(PASSED, None, None, _texts(rows))


def _build_spill_output(
    card: str, ints: np.ndarray, floats: np.ndarray
) -> pd.DataFrame:
    json_rows = [json.dumps({"card_id": card}).encode()] * len(ints)
    return _build_output_frame(HANDED_OVER, _mark_as_history(ints), floats, json_rows)


def _mark_as_history(ints: np.ndarray) -> np.ndarray:
    ints[:, 0], ints[-1, 0] = REMEMBERED, LAST_REMEMBERED
    return ints


def _build_passthrough_batch(rows: pa.RecordBatch) -> pd.DataFrame:
    zeros = np.zeros(len(rows), PACKED_DTYPE)
    return _build_output_batch(PASSED, zeros["counters"], zeros["measures"], rows)


def _build_output_batch(
    outcome: int, ints: np.ndarray, floats: np.ndarray, rows: pa.RecordBatch
) -> pd.DataFrame:
    columns = [
        np.full(len(rows), outcome, np.int64),
        *ints.T,
        *floats.T,
        rows.to_struct_array(),
    ]
    return pd.DataFrame(
        {
            "batch": [
                pa.record_batch(columns, OUTPUT_SCHEMA.names).serialize().to_pybytes()
            ]
        },
        dtype=object,
    )


def _build_output_frame(
    outcome: int,
    ints: np.ndarray | None,
    floats: np.ndarray | None,
    json_rows: list[bytes],
) -> pd.DataFrame:
    """Build ``OUTPUT_SCHEMA`` rows as a single object block, the fastest layout for pandas to create and concatenate."""
    values = np.empty((len(json_rows), len(OUTPUT_COLUMNS)), object)
    float_start = 1 + len(INT_FIELDS)
    values[:, 0], values[:, 1:float_start], values[:, float_start:-1], values[:, -1] = (
        outcome,
        ints,
        floats,
        json_rows,
    )
    return pd.DataFrame(values, columns=OUTPUT_COLUMNS, dtype=object, copy=False)
