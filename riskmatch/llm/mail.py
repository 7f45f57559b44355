"""All-to-all message exchange between blocks and buckets, batched to minimise shuffled rows.

With n senders and n addresses, one row per message would produce n^2 rows that shrink as n grows.
Instead, each sender packs its messages into one batch for each of a few address ranges. Relay stages
then merge the batches of a few senders and split them by narrower ranges, until each batch has a
single destination address.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from riskmatch.llm import arrays

# Maximum batches emitted per sender or relay. No relay stage is needed up to this many addresses.
FAN_OUT = 1024

MESSAGE_BATCH_SCHEMA = (
    "address int, senders int, envelopes binary, records binary, payload binary"
)

# `size` is the number of records or flags in a message; the last two fields are byte lengths.
_HEADER_DTYPE = np.dtype(
    [
        (name, "<u4")
        for name in ("block", "round", "bucket", "size", "records", "payload")
    ]
)


class MessageBatch(NamedTuple):
    """Message headers (`envelopes`) with the concatenated bytes of their records and payloads."""

    envelopes: np.ndarray
    records: np.ndarray
    payload: np.ndarray

    @classmethod
    def of(
        cls, buffers: dict[str, tuple[np.ndarray, np.ndarray]], **fields
    ) -> MessageBatch:
        """Build a batch from each part's bytes and offsets. Scalar fields apply to every message."""
        headers = np.zeros(len(fields["size"]), _HEADER_DTYPE)
        fields |= {part: np.diff(offsets) for part, (_, offsets) in buffers.items()}
        for name, values in fields.items():
            headers[name] = values
        empty = [np.zeros(0, np.uint8)]
        return cls(headers, *(buffers.get(part, empty)[0] for part in cls._fields[1:]))

    @classmethod
    def of_flags(cls, flags: np.ndarray, size: np.ndarray, **fields) -> MessageBatch:
        """Build a batch of bit-packed flags, with `size[i]` flags in message `i`."""
        is_flag = _non_padding_mask(size)
        bits = np.zeros(len(is_flag), bool)
        bits[is_flag] = flags
        records = np.packbits(bits), arrays.sizes_to_offsets((size + 7) // 8)
        return cls.of({"records": records}, size=size, **fields)

    @classmethod
    def from_sacks(cls, batches: pa.Table) -> MessageBatch:
        headers, records, payload = (
            arrays.buffers(batches[part])[0] for part in cls._fields
        )
        return cls(headers.view(_HEADER_DTYPE), records, payload)

    def field(self, name: str) -> np.ndarray:
        return self.envelopes[name].astype(np.int64)

    def flags(self) -> np.ndarray:
        return np.unpackbits(self.records).view(bool)[
            _non_padding_mask(self.field("size"))
        ]

    def take(self, indices: np.ndarray) -> MessageBatch:
        def take_part(part: str) -> np.ndarray:
            values = arrays.from_buffers(
                getattr(self, part), arrays.sizes_to_offsets(self.field(part))
            )
            return arrays.buffers(values.take(indices))[0]

        return MessageBatch(
            self.envelopes[indices], take_part("records"), take_part("payload")
        )

    def where(self, chosen: np.ndarray) -> MessageBatch:
        return self.take(np.flatnonzero(chosen))

    def sorted_by(self, name: str) -> MessageBatch:
        return self.take(np.argsort(self.envelopes[name], kind="stable"))

    def plus(self, other: MessageBatch) -> MessageBatch:
        return MessageBatch(*map(np.concatenate, zip(self, other)))


class MessageRouter:
    """Routes messages by the header field `address_field`, whose values are below `n_addresses`."""

    def __init__(self, address_field: str, n_addresses: int):
        self.to = address_field
        self.n_relays = next(n for n in count() if FAN_OUT ** (n + 1) >= n_addresses)
        self.fan = next(n for n in count(1) if n ** (self.n_relays + 1) >= n_addresses)

    def post(self, messages: MessageBatch, sender: int) -> pa.Table:
        return self._sacks(messages, sender, self.n_relays)

    def deliver(self, batches: DataFrame, n_partitions: int) -> GroupedData:
        """Shuffle the batches from `post` through the relay stages and group them by destination."""
        for relays_left in reversed(range(self.n_relays)):
            grouped = batches.repartition(n_partitions, "address", "senders").groupBy(
                "address", "senders"
            )
            batches = grouped.applyInArrow(
                self._relay(relays_left), MESSAGE_BATCH_SCHEMA
            )
        return batches.repartition(n_partitions, "address").groupBy("address")

    def _relay(self, relays_left: int):
        def rebatch(batches: pa.Table) -> pa.Table:
            return self._sacks(
                MessageBatch.from_sacks(batches),
                batches["senders"][0].as_py(),
                relays_left,
            )

        return rebatch

    def _sacks(self, messages: MessageBatch, sender: int, relays_left: int) -> pa.Table:
        messages = messages.sorted_by(self.to)
        addresses = (messages.field(self.to) // self.fan**relays_left).astype(np.int32)
        starts = np.flatnonzero(arrays.run_start_mask(addresses))
        bounds = np.append(starts, len(addresses))
        offsets = [
            bounds,
            *(
                arrays.sizes_to_offsets(messages.field(p))[bounds]
                for p in MessageBatch._fields[1:]
            ),
        ]
        binary_columns = (
            part.cast(pa.binary())
            for part in map(arrays.from_buffers, messages, offsets)
        )
        senders = np.full(len(starts), sender // self.fan, np.int32)
        column_names = ["address", "senders", *MessageBatch._fields]
        return pa.table([addresses[starts], senders, *binary_columns], column_names)


def _non_padding_mask(sizes: np.ndarray) -> np.ndarray:
    """Return a mask of the data bits when each run of `sizes[i]` bits is padded to whole bytes."""
    lengths = np.column_stack([sizes, -sizes % 8]).ravel()
    return np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
