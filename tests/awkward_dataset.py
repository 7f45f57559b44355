"""A synthetic edge-case dataset with all the dirty data, ties and skew that the tables allow."""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

from riskmatch.models.store import to_record
from riskmatch.schemas import NEEDS_SCHEMA, PROFILE_SCHEMA
from tests import samples
from tests.samples import INF, NAN, Record

HOT_CLIENT = -5
_CLIENT_IDS = [HOT_CLIENT] * 20 + [0, 2**63 - 1, *range(10, 48)]

# Consecutive ids this large collide when cast to double.
_REQUEST_IDS = [-3, 0, *range(5, 400, 2), *range(2**62, 2**62 + 200)]
_HOT_ID = 7

_EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, 0.0, -0.0, -1.0, 1.0, 1e9]
_RISKS = [0.0, -0.0, 0.25, 0.25, 0.5, 0.5, 0.75, 1.0, 45.0, -1.0, None, NAN, INF, -INF]
_FLAGS = [0, 0, 0, 1, 1, 1, None, 2]

# Synthetic payloads and CSV lines, deliberately malformed for the tests.
_BAD_PAYLOADS = [
    None,
    b"",
    b"\xff\xfe",
    b'{"id": 5, "client_id"',
    b'{"id": "5", "client_id": 10}',
    b'{"id": 5, "client_id": 10.0}',
    b'{"id": 5}',
    b'{"id": 99999999999999999999, "client_id": 10}',
    b'{"row": {"id": 5, "client_id": 10}}',
]
_BAD_DUMP_LINES = [
    None,
    "",
    ",".join(NEEDS_SCHEMA.names),
    "5;40;1",
    "5,40.5,1,2,0.5,,60,100,1,0,0,10",
    "5,40,1,2,NaN,,60,100,1,0,0,10",
    "5,3000000000,1,2,0.5,,60,100,1,0,0,10",
    ",40,1,2,0.5,,60,100,1,0,0,10",
    "5,40,1,2,0.5,,60,100,1,0,0,10,",
]


def write(output_dir: Path) -> str:
    rng = Random(1)
    needs = _make_needs(rng)
    market_products = _products(rng, range(1000, 1120))
    return samples.write_dataset(
        output_dir,
        needs=_shuffle_rows(rng, needs),
        notifications=_shuffle_rows(rng, _make_notifications(rng, needs)),
        new_requests=_with_duplicates(rng, _forms(rng)),
        needs_dump=_shuffle_rows(rng, _make_dump_lines(rng)),
        outside_scores=_with_duplicates(rng, _make_outside_scores(rng)),
        products=_products(rng, range(30)),
        product_changes=_with_duplicates(rng, _make_product_changes(rng)),
        market_products=_with_duplicates(rng, market_products),
        risk_models=_make_models(),
    )


def write_empty_dataset(output_dir: Path) -> str:
    return samples.write_dataset(output_dir, risk_models=_make_models())


def _make_models() -> list[Record]:
    live_model = samples.model("live", (5, 3, 2), "sigmoid", seed=2)
    return [
        to_record(live_model),
        to_record(samples.model("candidate", (4, 1), "linear", seed=3)),
    ]


def _shuffle_rows(rng: Random, rows: list[Record]) -> list[Record]:
    return rng.sample(rows, len(rows))


def _with_duplicates(rng: Random, rows: list[Record]) -> list[Record]:
    return _shuffle_rows(
        rng, rows + rng.choices(rows, k=10) + rows[:1] * (len(rows) // 2)
    )


def _make_profile(rng: Random) -> Record:
    profile = {
        "age": rng.choice([rng.randint(18, 90)] * 20 + [130, -4]),
        "gender": rng.randint(0, 1),
        "family_members": rng.randint(0, 5),
        "financial_education": rng.random(),
        "income": rng.lognormvariate(4, 1),
        "wealth": rng.lognormvariate(4, 1.5),
        "income_investment": rng.choice([0, 1] * 8 + [2]),
        "accumulation_investment": rng.choice([0, 1] * 8 + [-1]),
    }
    while rng.random() < 0.2:
        col_name = rng.choice(PROFILE_SCHEMA.names)
        is_double = col_name in ("income", "wealth", "financial_education")
        profile[col_name] = rng.choice(_EDGE_CASE_NUMBERS) if is_double else None
    return profile


def _make_needs(rng: Random) -> list[Record]:
    rows = []
    for request_id in _REQUEST_IDS:
        row = samples.request(request_id, rng.choice(_CLIENT_IDS), **_make_profile(rng))
        if rows and rng.random() < 0.15:
            row = {**rng.choice(rows), "id": request_id}
        row["risk_propensity"] = rng.choice([None, rng.random(), rng.choice(_RISKS)])
        rows.append(row)
    return rows


def _make_notifications(rng: Random, needs: list[Record]) -> list[Record]:
    notified_needs = [
        row for i, row in enumerate(needs) if i % 60 >= 7 and i < len(needs) - 9
    ]
    payloads = []
    for row in notified_needs:
        event = {"id": row["id"], "client_id": row["client_id"]}
        extra_events = [
            event,
            {"id": _HOT_ID, "client_id": rng.randint(100, 160)},
            {**event, "client_id": rng.randint(100, 300)},
            {**event, "id": rng.choice([4, 2**63 - 1])},
        ]
        for body in [event, *(extra for extra in extra_events if rng.random() < 0.25)]:
            json_variant = rng.choice(
                [body, dict(reversed(body.items())), {**body, "note": "é"}]
            )
            payloads.append(json.dumps(json_variant, ensure_ascii=False).encode())
        if rng.random() < 0.1:
            payloads.append(rng.choice(_BAD_PAYLOADS))
    # Use multiples of ten minutes so that many events fall on a day, session gap or window boundary.
    return [
        samples.make_raw_message(
            2**60 + i, payload, 10 * (i // 2 - rng.choice([0] * 9 + [3, 400]))
        )
        for i, payload in enumerate(payloads)
    ] + [
        samples.make_message(2**61 + i, _HOT_ID + 2 * i, 10, 30 * i + i // 7)
        for i in range(20)
    ]


def _forms(rng: Random) -> list[Record]:
    client_ids = [*_CLIENT_IDS, None, None, 900, 901]
    form_numbers = [*range(-5, 90), *range(2**62, 2**62 + 30)]
    return [
        samples.form(form_no, rng.choice(client_ids), **_make_profile(rng))
        for form_no in form_numbers
    ]


def _make_dump_lines(rng: Random) -> list[Record]:
    def make_line() -> str:
        request_id = rng.choice(
            [_HOT_ID, rng.choice(_REQUEST_IDS), rng.randint(1000, 1010)]
        )
        age = rng.choice(["45", "45.0", " 61\t", "", "-0"])
        return f"{request_id},{age},1,2,{rng.random():.3f},,60.25,-100,1,0,0,{rng.choice(_CLIENT_IDS)}\r"

    lines = [make_line() for _ in range(80)] + _BAD_DUMP_LINES
    return [
        {"line_no": line_no, "line": line}
        for line_no, line in enumerate(_shuffle_rows(rng, lines))
    ]


def _make_outside_scores(rng: Random) -> list[Record]:
    return [
        {
            "update_no": update_no,
            "id": rng.choice(
                [_HOT_ID, rng.choice(_REQUEST_IDS), rng.choice(_REQUEST_IDS[:40]), 4]
            ),
            "risk_propensity": rng.choice([rng.random()] * 5 + [NAN, INF, 45.0]),
            "financial_status": rng.choice([rng.random()] * 5 + [None, NAN]),
            "scored_at": samples.at(10 * rng.randint(0, rng.choice([40, 300]))),
        }
        for update_no in range(500)
    ]


def _products(rng: Random, product_ids) -> list[Record]:
    def sample_risk():
        return rng.choice([round(rng.uniform(0.3, 0.8), 2), rng.choice(_RISKS)])

    return [
        samples.product(pid, rng.choice(_FLAGS), rng.choice(_FLAGS), sample_risk())
        for pid in product_ids
    ]


def _make_product_changes(rng: Random) -> list[Record]:
    changed_products = _products(
        rng, [rng.choice([3, rng.randint(15, 40)]) for _ in range(90)]
    )
    return [
        {
            **product,
            "change_no": change_no,
            "changed_at": samples.at(200 * rng.randint(0, 15)),
            "withdrawn": rng.random() < 0.3,
        }
        for change_no, product in enumerate(changed_products)
    ]
