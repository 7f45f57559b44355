from __future__ import annotations

import json
from random import Random

import pytest

from riskmatch.operators.events import (
    requests_to_messages,
    decode,
    parse_events,
    get_malformed_messages,
)
from riskmatch.schemas import NEEDS_SCHEMA
from tests.samples import (
    create_df,
    messages,
    make_raw_message,
    records,
    request,
    values,
)

OK = ("ok", 1, 2)
BAD_ID = ("bad_id", None, None)
BAD_CLIENT = ("bad_client", None, None)

# Synthetic payloads, most of them deliberately malformed.
PAYLOAD_CASES = {
    b'{"id" : 1, "client_id" : 2}': OK,
    b' \n{\t"client_id":2,\r"id":1} ': OK,
    b'{"id":1,"client_id":2,"row":{"id":9,"id":8}}': OK,
    b'{"id":9,"id":1,"client_id":2}': OK,
    b'{"id":"x","id":1,"client_id":2}': OK,
    b'{"id":{"a":1,"a":2},"id":1,"client_id":2}': OK,
    b'{"id":1e999,"id":1,"client_id":2}': OK,
    b'{"\\u0069d":1,"client_id":2}': OK,
    b'{"ID":9,"id":1,"Client_Id":9,"client_id":2}': OK,
    b'{"id":1,"client_id":2,"note":"\\"}], \xc3\xa9"}': OK,
    b'{"id":-0,"client_id":0}': ("ok", 0, 0),
    b'{"id":9223372036854775807,"client_id":-9223372036854775808}': (
        "ok",
        2**63 - 1,
        -(2**63),
    ),
    None: BAD_ID,
    b"": BAD_ID,
    b"null": BAD_ID,
    b"1": BAD_ID,
    b'{"id":1,"id":"1","client_id":2}': BAD_ID,
    b'{"id":1,"id":null,"client_id":2}': BAD_ID,
    b'{"id":1.0,"client_id":2}': BAD_ID,
    b'{"id":1e0,"client_id":2}': BAD_ID,
    b'{"id":true,"client_id":2}': BAD_ID,
    b'{"id":[1],"client_id":2}': BAD_ID,
    b'{"id":01,"client_id":2}': BAD_ID,
    b'{"id":+1,"client_id":2}': BAD_ID,
    b'{"id":9223372036854775808,"client_id":2}': BAD_ID,
    b'{"row_id":1,"client_id":2}': BAD_ID,
    b"{'id':1,'client_id':2}": BAD_ID,
    b'{"id":1,"client_id":2': BAD_ID,
    b'{"id":1,"client_id":2,}': BAD_ID,
    b'{"id":1,"client_id":2}x': BAD_ID,
    b'{"id":1,"client_id":2}]': BAD_ID,
    b'{"id":1,"client_id":2},{"id":1}': BAD_ID,
    b'{"id":1,"client_id":2}{"id":1,"client_id":2}': BAD_ID,
    b'[{"id":1,"client_id":2}]': BAD_ID,
    b'{"id":1,"client_id":2,"x":NaN}': BAD_ID,
    b'{"id":1,"client_id":2,"x":"\xff"}': BAD_ID,
    b'{"id":1,"client_id":2,"x":"\t"}': BAD_ID,
    b'{"id":1,"client_id":2,"x":"\\q"}': BAD_ID,
    b'\xef\xbb\xbf{"id":1,"client_id":2}': BAD_ID,
    '{"id":1,"client_id":2}'.encode("utf-16-le"): BAD_ID,
    b'{"id":1}': BAD_CLIENT,
    b'{"id":1,"client_id":"2"}': BAD_CLIENT,
    b'{"id":1,"client_id":2.0}': BAD_CLIENT,
    b'{"id":1,"client_id":null}': BAD_CLIENT,
    b'{"id":1,"client_id":{"a":1,"a":2}}': BAD_CLIENT,
    b'{"id":1,"client_id":1e999}': BAD_CLIENT,
    b'{"id":1,"client_id":123456789012345678901234567890123456789012}': BAD_CLIENT,
}


def reference_decode(payload: bytes | None) -> tuple:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads((payload or b"").decode(), parse_constant=reject_constant)
    except ValueError:
        return BAD_ID
    ids = (
        [parsed.get(name) for name in ("id", "client_id")]
        if type(parsed) is dict
        else [None]
    )
    is_valid = [type(value) is int and -(2**63) <= value < 2**63 for value in ids]
    return ("ok", *ids) if all(is_valid) else BAD_CLIENT if is_valid[0] else BAD_ID


def build_message_log(spark, payloads):
    return messages(
        spark, (make_raw_message(seq, payload) for seq, payload in enumerate(payloads))
    )


def decode_payloads(spark, payloads) -> dict:
    rows = records(decode(build_message_log(spark, payloads)))
    return {
        row["payload"]: (row["status"], row["id"], row["client_id"]) for row in rows
    }


@pytest.fixture(scope="module")
def verdicts(spark) -> dict:
    return decode_payloads(spark, PAYLOAD_CASES)


@pytest.mark.parametrize("payload", PAYLOAD_CASES)
def test_payload_decodes_to_expected_status(payload, verdicts):
    assert verdicts[payload] == PAYLOAD_CASES[payload] == reference_decode(payload)


def test_fuzzed_payloads_match_reference_parser(spark):
    rng = Random(0)

    def fuzz_payload() -> bytes:
        """Return a valid payload with random mutations applied."""
        payload = bytearray(
            rng.choice([payload for payload in PAYLOAD_CASES if payload][:12])
        )
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(payload))
            patch = rng.choices(
                b'{}[]",:-+.0123456789eE\\ nul\x00\x7f', k=rng.randint(0, 2)
            )
            payload[start : start + rng.randint(0, 2)] = patch
        return bytes(payload)

    payloads = {fuzz_payload() for _ in range(30_000)}
    assert decode_payloads(spark, payloads) == {
        payload: reference_decode(payload) for payload in payloads
    }


def test_large_payload_is_fully_parsed(spark):
    payload = json.dumps({"note": "x" * 1_000_000, "id": 1, "client_id": 2}).encode()
    assert decode_payloads(spark, [payload]) == {payload: OK}


def test_long_numbers_long_keys_and_deep_nesting_do_not_affect_status(spark):
    long_number = "9" * 1500
    nested = "[" * 30_000 + "]" * 30_000
    long_string = 'n\\"' * 30_000
    expected = {
        f'{{"id":1,"client_id":2,"n":{long_number}}}': OK,
        f'{{"n":{nested},"id":1,"client_id":2}}': OK,
        f'{{"{long_string}":"{long_string}","id":1,"client_id":2}}': OK,
        f'{{"id":1,"client_id":{long_number}}}': BAD_CLIENT,
        f'{{"id":1,"client_id":{nested}}}': BAD_CLIENT,
        f'{{"id":"1","client_id":2,"n":{nested}}}': BAD_ID,
        f'{{"id":1,"client_id":2,"n":[{nested}}}': BAD_ID,
        f'{{"id":1,"client_id":2,"n":"{long_string}\\q"}}': BAD_ID,
    }
    actual = decode_payloads(spark, [payload.encode() for payload in expected])
    assert [actual[payload.encode()] for payload in expected] == list(expected.values())


def test_deep_nesting_does_not_affect_status_even_with_duplicate_keys(spark):
    json_values = ["1", '"1"', "1.0", "null", "[1]", '{"id":3}', "true", "9" * 30]
    bodies = [
        f'"id":{first},"client_id":2,"id" :{second}}}'
        for first in json_values
        for second in json_values
    ]
    bodies += [
        f'"id":1,"client_id":2,"x":"\\":","client_\\u0069d":{value}}}'
        for value in json_values
    ]
    bodies = [
        *map(str.encode, bodies),
        *(case[1:] for case in PAYLOAD_CASES if case and case[:2] == b'{"'),
    ]
    nested_payloads = {
        body: b'{"n":' + b"[" * 1200 + b"]" * 1200 + b"," + body for body in bodies
    }
    actual = decode_payloads(spark, nested_payloads.values())
    assert {body: actual[nested_payloads[body]] for body in nested_payloads} == {
        body: reference_decode(b"{" + body) for body in nested_payloads
    }


def test_every_message_is_either_an_event_or_malformed(spark):
    log_df = build_message_log(spark, PAYLOAD_CASES)
    statuses = [status for status, _, _ in PAYLOAD_CASES.values()]
    assert values(parse_events(log_df), "seq") == [
        seq for seq, status in enumerate(statuses) if status == "ok"
    ]
    assert values(get_malformed_messages(log_df), "seq", "payload", "reason") == [
        (seq, payload, status)
        for seq, (payload, status) in enumerate(zip(PAYLOAD_CASES, statuses))
        if status != "ok"
    ]


def test_message_round_trip_preserves_64_bit_ids(spark):
    id_pairs = [(-(2**63), 0), (1, -7), (2**53 + 1, 2**63 - 1)]
    messages_df = requests_to_messages(
        create_df(spark, NEEDS_SCHEMA, (request(*pair) for pair in id_pairs))
    )
    assert values(parse_events(messages_df), "id", "client_id") == id_pairs
    assert json.loads(values(messages_df, "seq", "payload")[1][1]) == {
        "id": 1,
        "client_id": -7,
    }
