"""Look up corpus-wide n-gram statistics for each document without creating a Spark row per n-gram.

Exploded n-gram rows are several times larger than the text, and common n-grams are hot keys. Instead, documents are
hash-partitioned into shards by id. Each shard pre-aggregates its n-grams and sends each distinct one once, in a
compressed block, to the reducer that owns its hash range. The reducer handles the requests from all shards, and its
responses are cogrouped with each shard's documents. However frequent an n-gram is, it is sent only once per shard.

Every step is a pure function of a group's rows, so Spark can recompute it after losing an executor. The texts are
shuffled once, and all steps of a query reuse that exchange.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.llm.arrays import lengths_to_offsets
from txrisk.llm.corpus import deduplicate_by_id
from txrisk.llm.text import Columns, TextBatch, release_memory
from txrisk.schemas import BINARY, INT, build_schema

SHARD_BYTES_SETTING = "spark.txrisk.llm.shardBytes"
MIN_SHARD_BYTES = 2**23
# There is one block per pair of shards. To keep at least this many bytes of text per block, shard size grows with the
# square root of corpus size: 22 MB at 1 TB and 226 MB at 100 TB. A worker needs about 30x the shard size in memory.
MIN_TEXT_PER_SHUFFLE_BLOCK = 512

SHUFFLE_BLOCK_SCHEMA = build_schema(shard=INT, owner=INT, content=BINARY)


@dataclass(frozen=True)
class Shard:
    """The documents processed by one task, sorted by id, with a boolean mask of the marked documents."""

    number: int
    ids: np.ndarray
    texts: TextBatch
    marked: np.ndarray


@dataclass(frozen=True, eq=False)
class ShardedCorpus:
    """Documents with unique ids, hash-partitioned into ``count`` shards of roughly equal size.

    ``marked_ids`` flags a subset of the documents. The ids are shuffled with the documents to avoid a join.
    """

    docs: DataFrame
    count: int
    marked_ids: DataFrame | None

    @classmethod
    def of(cls, docs: DataFrame, marked_ids: DataFrame | None = None) -> ShardedCorpus:
        """Build a corpus with a shard count based on total text size. The shard count does not affect results."""
        spark = docs.sparkSession
        docs = deduplicate_by_id(
            docs.select(col("doc_id").cast("long"), col("text").cast("string"))
        )
        total_bytes = docs.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
        default_shard_bytes = max(
            MIN_SHARD_BYTES, math.isqrt(MIN_TEXT_PER_SHUFFLE_BLOCK * total_bytes)
        )
        min_shards = math.ceil(
            total_bytes
            / int(spark.conf.get(SHARD_BYTES_SETTING, str(default_shard_bytes)))
        )
        return cls(
            docs, max(min_shards, spark.sparkContext.defaultParallelism), marked_ids
        )

    def map(
        self,
        func: Callable[..., Columns],
        output_schema: StructType,
        *responses: DataFrame,
    ) -> DataFrame:
        """Apply ``func(shard, *tables)`` to each shard, passing one table per :meth:`consult` result in ``responses``."""
        arrow_schema = to_arrow_schema(output_schema)
        n_rounds = len(responses)

        def process_shard(rows: pa.Table, blocks: pa.Table | None) -> pa.Table:
            ids = rows["doc_id"].to_numpy()
            is_marker = rows["text"].is_null().to_numpy()
            doc_indices = np.flatnonzero(~is_marker)[np.argsort(ids[~is_marker])]
            if not len(doc_indices):
                return arrow_schema.empty_table()
            texts = TextBatch.of(rows["text"].take(doc_indices))
            shard = Shard(
                rows["shard"][0].as_py(),
                ids[doc_indices],
                texts,
                np.isin(ids[doc_indices], ids[is_marker]),
            )
            blocks_by_round = (
                blocks.filter(pc.equal(blocks["turn"], round_id))
                for round_id in range(n_rounds)
            )
            tables = [
                pa.concat_tables(_deserialize_blocks(part.sort_by("owner")))
                for part in blocks_by_round
            ]
            release_memory()
            return pa.Table.from_pydict(func(shard, *tables), arrow_schema)

        rows = self.docs.fillna({"text": ""})
        if self.marked_ids is not None:
            marker_rows = (
                self.marked_ids.select(col("doc_id").cast("long")).dropna().distinct()
            )
            rows = rows.unionByName(marker_rows, allowMissingColumns=True)
        shards = rows.withColumn(
            "shard", pmod(xxhash64("doc_id"), lit(self.count)).cast("int")
        ).groupBy("shard")
        if not responses:
            return shards.applyInArrow(
                lambda rows: process_shard(rows, None), output_schema
            )
        blocks = reduce(
            DataFrame.union,
            (
                df.withColumn("turn", lit(round_id))
                for round_id, df in enumerate(responses)
            ),
        )
        return shards.cogroup(blocks.groupBy("shard")).applyInArrow(
            process_shard, output_schema
        )

    def consult(
        self,
        request_fn: Callable[..., Columns],
        response_fn: Callable[[pa.Table], Columns],
        *prior_responses: DataFrame,
    ) -> DataFrame:
        """Run one request-response round, computing each shard's responses from the requests of all shards.

        ``request_fn(shard, *tables)`` must return rows sorted by ``key``, an unsigned 64-bit hash. ``response_fn``
        receives all rows in a key range, ordered by shard, and must return one row per input row. Pass the result to
        :meth:`map` or another :meth:`consult` call, where each shard receives it as a table in request order.
        """
        n_shards = self.count

        def build_request_blocks(shard: Shard, *tables: pa.Table) -> Columns:
            requests = pa.table(request_fn(shard, *tables))
            reducer_ids, sizes = np.unique(
                (requests["key"].to_numpy() >> 32) * n_shards >> 32, return_counts=True
            )
            if not len(requests):
                # Send an empty block so that the shard still receives the response schema.
                reducer_ids, sizes = [shard.number], [0]
            return {
                "shard": [shard.number] * len(reducer_ids),
                "owner": reducer_ids,
                "content": _serialize_blocks(requests, sizes),
            }

        def build_response_blocks(blocks: pa.Table) -> pa.Table:
            release_memory()
            blocks = blocks.sort_by("shard")
            requests = _deserialize_blocks(blocks)
            responses = _serialize_blocks(
                pa.table(response_fn(pa.concat_tables(requests))),
                [len(part) for part in requests],
            )
            return blocks.drop_columns("content").append_column("content", responses)

        return (
            self.map(build_request_blocks, SHUFFLE_BLOCK_SCHEMA, *prior_responses)
            .groupBy("owner")
            .applyInArrow(build_response_blocks, SHUFFLE_BLOCK_SCHEMA)
        )


def totals_by_key(questions: pa.Table) -> Columns:
    """Sum each non-key column by ``key`` and return the totals as one response row per input row."""
    _, group_ids = np.unique(questions["key"].to_numpy(), return_inverse=True)
    value_cols = [name for name in questions.column_names if name != "key"]
    return {
        name: np.bincount(group_ids, questions[name].to_numpy()).astype(np.int64)[
            group_ids
        ]
        for name in value_cols
    }


def _serialize_blocks(table: pa.Table, sizes: list[int] | np.ndarray) -> pa.Array:
    """Split a table into compressed Arrow IPC blocks with the given row counts."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    blocks = []
    for start, size in zip(lengths_to_offsets(sizes), sizes, strict=False):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write_table(
                _transpose_bytes(table.slice(start, size), to_planes=True)
            )
        blocks.append(sink.getvalue().to_pybytes())
    return pa.array(blocks, pa.binary())


def _deserialize_blocks(blocks: pa.Table) -> list[pa.Table]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    streams = (
        pa.ipc.open_stream(content.as_buffer(), options=options)
        for content in blocks["content"]
    )
    return [_transpose_bytes(stream.read_all(), to_planes=False) for stream in streams]


def _transpose_bytes(table: pa.Table, to_planes: bool) -> pa.Table:
    """Convert integer columns to or from byte planes (byte stream split), which compress better."""

    def transpose(values: np.ndarray) -> np.ndarray:
        shape = (
            (len(values), values.itemsize)
            if to_planes
            else (values.itemsize, len(values))
        )
        return values.view(np.uint8).reshape(shape).T.ravel().view(values.dtype)

    columns = [
        transpose(column.to_numpy()) if pa.types.is_integer(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, table.schema)
