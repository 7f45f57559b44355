from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from riskmatch.llm import mail
from riskmatch.llm.mail import MessageBatch, MessageRouter
from riskmatch.llm.substring_dedup import remove_repeated_passages
from tests.llm import test_suffix_dedup
from tests.llm.corpora import create_df, in_order, generate_text


def make_flags(sender: int, destination: int) -> np.ndarray:
    return np.arange((sender + destination) % 11) % 3 == sender % 3


@pytest.mark.parametrize("n", [8, 16, 32, 64, 128])
def test_row_count_per_hop_scales_linearly_with_senders(monkeypatch, n):
    def group_by_keys(tables: list[pa.Table], *keys: str) -> list[pa.Table]:
        combined = pa.concat_tables(tables)
        groups = defaultdict(list)
        assert len(combined) <= 8 * n
        for index, key in enumerate(zip(*(combined[key].to_pylist() for key in keys))):
            groups[key].append(index)
        return [combined.take(indices) for _, indices in sorted(groups.items())]

    monkeypatch.setattr(mail, "FAN_OUT", 8)
    router, tables = MessageRouter("bucket", n), []
    for block in range(n):
        flags = [make_flags(block, bucket) for bucket in range(n)]
        sizes = np.array(list(map(len, flags)))
        fields = {"block": block, "bucket": np.arange(n)}
        tables.append(
            router.post(
                MessageBatch.of_flags(np.concatenate(flags), sizes, **fields), block
            )
        )
    for remaining_relays in reversed(range(router.n_relays)):
        tables = list(
            map(
                router._relay(remaining_relays),
                group_by_keys(tables, "address", "senders"),
            )
        )
    for bucket, received in zip(
        range(n), group_by_keys(tables, "address"), strict=True
    ):
        sent = np.concatenate([make_flags(block, bucket) for block in range(n)])
        assert (
            MessageBatch.from_sacks(received).sorted_by("block").flags().tolist()
            == sent.tolist()
        )


def test_multi_hop_routing_does_not_change_results(spark, monkeypatch):
    rows = [
        (n, f"{generate_text(n, 30)} {generate_text(n % 7, 40)} {generate_text(-n, 5)}")
        for n in range(60)
    ]
    docs = create_df(spark, rows)
    single_hop_result = in_order(remove_repeated_passages(docs).collect())
    monkeypatch.setattr(mail, "FAN_OUT", 4)
    assert (
        in_order(remove_repeated_passages(docs, block_bytes=3000).collect())
        == single_hop_result
    )
    actual = test_suffix_dedup.found(docs, block_bytes=3000)
    assert actual == test_suffix_dedup.brute_force(rows, 200)
