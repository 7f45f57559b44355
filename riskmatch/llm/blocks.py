"""Split a corpus into bounded-size blocks that exchange key lookups through shuffles.

Exact deduplication must check, for each word or byte in the corpus, whether a match occurs
elsewhere. One Spark row per lookup would be many times larger than the text. Instead, the text is
shuffled once into blocks, and each round of lookups is a pair of shuffles of packed arrays:
a block sends its distinct keys to the buckets that own them and receives a few flag bits per key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Generator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskmatch.llm import arrays
from riskmatch.llm.mail import MESSAGE_BATCH_SCHEMA, MessageBatch, MessageRouter
from riskmatch.llm.texts import quoted_col, utf8
from riskmatch.session import get_shuffle_partitions
from riskmatch.sources.files import stage

_DEFAULT_BLOCK_BYTES = 2 << 20
_MIN_BLOCK_BYTES = 64 << 10
_ROW_BYTES = 32
_MAX_ID = 2**63 - 1


class Block(NamedTuple):
    """A block of documents sorted by id, with null ids last."""

    ids: np.ndarray
    texts: pa.LargeBinaryArray


class BlockRequest(NamedTuple):
    """One record per key, sorted ascending by `routes`, the hashes that determine the buckets."""

    routes: np.ndarray
    records: np.ndarray
    payload: pa.LargeBinaryArray | None = None


class ExchangeRound(NamedTuple):
    """Defines how buckets respond to the requests of one round.

    `judge` takes all of a bucket's records, their source blocks and the payload bytes.
    It returns the concatenated flags of all records and the number of flags per record.
    """

    record_type: np.dtype
    judge: Callable[
        [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray | int]
    ]
    blocks_per_bucket: int


# The block side of the exchange: a generator that yields one request per round, receives the
# response flags, and returns its result columns. It must be deterministic, because every stage
# replays it from the start.
BlockProtocol = Callable[[Block], Generator[BlockRequest, np.ndarray, list[pa.Array]]]


def run_block_protocol(
    docs: DataFrame,
    protocol: BlockProtocol,
    rounds: Sequence[ExchangeRound],
    result_schema: str,
    block_bytes: int | None = None,
) -> DataFrame:
    """Run `protocol` on every block of `docs` and append its result columns to each row.

    The result is a single lazy plan in which all stages read the same shuffle of the text. Blocks
    depend only on content, so losing an executor reruns only the tasks whose output it held.

    The default block size is 2 MB. Above about 130 GB it grows with the square root of the corpus
    size, reaching 57 MB at 100 TB, so that each block still has many keys per bucket.
    """
    result_struct = StructType.fromDDL(result_schema)
    passthrough = [
        field for field in docs.schema if field.name.lower() not in result_struct.names
    ]
    rows, n_blocks = _assign_blocks(
        docs, [field.name for field in passthrough], block_bytes
    )
    n_tasks = min(n_blocks, get_shuffle_partitions(docs.sparkSession))
    blocks = rows.repartition(n_tasks, "block").groupBy("block")
    block_router = MessageRouter("block", n_blocks)

    def apply_to_blocks(func, messages: DataFrame | None, schema) -> DataFrame:
        if messages is None:
            return blocks.applyInArrow(lambda table: func(table, None), schema)
        return blocks.cogroup(block_router.deliver(messages, n_tasks)).applyInArrow(
            func, schema
        )

    messages = None
    for round_idx, exchange in enumerate(rounds):
        n_buckets = math.ceil(n_blocks / exchange.blocks_per_bucket)
        bucket_router = MessageRouter("bucket", n_buckets)
        requests = apply_to_blocks(
            _make_request_fn(protocol, round_idx, n_buckets, bucket_router),
            messages,
            MESSAGE_BATCH_SCHEMA,
        )
        messages = bucket_router.deliver(requests, n_tasks).applyInArrow(
            _make_response_fn(exchange, round_idx, block_router), MESSAGE_BATCH_SCHEMA
        )

    schema = StructType(
        [field for field in rows.schema if field.name.startswith("column_")]
    )
    schema = StructType([*schema, *result_struct])
    result_df = apply_to_blocks(
        _make_result_fn(protocol, len(rounds), schema.names), messages, schema
    )
    return result_df.toDF(*(field.name for field in passthrough), *result_struct.names)


def _assign_blocks(
    docs: DataFrame, passthrough_cols: list[str], block_bytes: int | None
) -> tuple[DataFrame, int]:
    """Assign rows to blocks by range of their (id, text) hash; return the rows and block count."""
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("id"),
        utf8("text").alias("bytes"),
        *(
            quoted_col(name).alias(f"column_{i}")
            for i, name in enumerate(passthrough_cols)
        ),
    )
    digest = F.xxhash64("id", "bytes")
    digest_stats = rows.groupBy(digest).agg(
        F.sum(F.length("bytes") + _ROW_BYTES).alias("size"), F.count("*").alias("rows")
    )
    duplicate_bytes = F.when(F.col("rows") > 1, F.col("size"))
    total_bytes, max_duplicate_bytes = digest_stats.agg(
        F.sum("size"), F.max(duplicate_bytes)
    ).first()
    total_bytes = total_bytes or 1
    block_bytes = block_bytes or max(_DEFAULT_BLOCK_BYTES, math.isqrt(32 * total_bytes))
    if (max_duplicate_bytes or 0) > block_bytes:
        # Rows with the same id and text can only be spread across blocks by a materialized row id.
        rows = stage(rows.withColumn("row", F.monotonically_increasing_id()))
        digest = F.xxhash64("row")

    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        min(parallelism, math.ceil(total_bytes / _MIN_BLOCK_BYTES)),
    )
    rows = rows.withColumn("digest", F.shiftrightunsigned(digest, 1)).drop("row")
    block_id = F.shiftright(F.shiftright("digest", 32) * n_blocks, 31).cast("int")
    return rows.withColumn("block", block_id), n_blocks


def _replay_protocol(
    protocol: BlockProtocol, table: pa.Table, messages: pa.Table | None, n_rounds: int
):
    """Replay `n_rounds` rounds; return the sorted rows, responses, and next request or result."""
    table = table.sort_by([("id", "ascending"), ("digest", "ascending")])
    responses = []
    if n_rounds:
        batch = MessageBatch.from_sacks(messages).sorted_by("bucket")
        responses = [
            batch.where(batch.field("round") == n).flags() for n in range(n_rounds)
        ]

    generator = protocol(
        Block(table["id"].to_numpy(), arrays.to_binary_array(table["bytes"]))
    )
    try:
        output = next(generator)
        for flags in responses:
            output = generator.send(flags)
    except StopIteration as stop:
        output = stop.value
    return table, responses, output


def _make_request_fn(
    protocol: BlockProtocol, round_idx: int, n_buckets: int, router: MessageRouter
):
    def build_requests(table: pa.Table, messages: pa.Table | None) -> pa.Table:
        table, responses, request = _replay_protocol(
            protocol, table, messages, round_idx
        )
        block_id = table["block"][0].as_py()
        buckets = (request.routes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(
            32
        )
        bounds = np.append(np.flatnonzero(arrays.run_start_mask(buckets)), len(buckets))
        contents = {
            "records": arrays.buffers(arrays.from_buffers(request.records, bounds))
        }
        if request.payload is not None:
            data, offsets = arrays.buffers(request.payload)
            contents["payload"] = data, offsets[bounds]
        requests = MessageBatch.of(
            contents,
            size=np.diff(bounds),
            block=block_id,
            round=round_idx,
            bucket=buckets[bounds[:-1]],
        )
        # Forward earlier responses along with the requests to keep the query plan linear.
        prior_responses = MessageBatch.of_flags(
            np.concatenate([np.zeros(0, bool), *responses]),
            np.array([len(flags) for flags in responses], np.int64),
            block=block_id,
            round=np.arange(round_idx),
            bucket=block_id % n_buckets,
        )
        return router.post(requests.plus(prior_responses), block_id)

    return build_requests


def _make_response_fn(exchange: ExchangeRound, round_idx: int, router: MessageRouter):
    def build_responses(messages: pa.Table) -> pa.Table:
        bucket_id = messages["address"][0].as_py()
        batch = MessageBatch.from_sacks(messages)
        is_current_round = batch.field("round") == round_idx
        requests = batch.where(is_current_round)
        prior_responses = batch.where(~is_current_round)
        if not is_current_round.any():
            return router.post(prior_responses, bucket_id)
        block_ids = requests.field("block").astype(np.int32)
        sizes = requests.field("size")
        records = requests.records.view(exchange.record_type)
        flags, flag_counts = exchange.judge(
            records, np.repeat(block_ids, sizes), requests.payload
        )
        bounds = arrays.sizes_to_offsets(np.broadcast_to(flag_counts, len(records)))[
            arrays.sizes_to_offsets(sizes)
        ]
        responses = MessageBatch.of_flags(
            flags, np.diff(bounds), block=block_ids, round=round_idx, bucket=bucket_id
        )
        return router.post(responses.plus(prior_responses), bucket_id)

    return build_responses


def _make_result_fn(protocol: BlockProtocol, n_rounds: int, column_names: list[str]):
    def build_result(table: pa.Table, messages: pa.Table) -> pa.Table:
        table, _, results = _replay_protocol(protocol, table, messages, n_rounds)
        passthrough = [
            table[name] for name in column_names[: len(column_names) - len(results)]
        ]
        return pa.table([*passthrough, *results], column_names)

    return build_result
