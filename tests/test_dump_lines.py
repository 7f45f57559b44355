from __future__ import annotations

import pytest

from riskmatch.operators.dump_lines import parse_lines
from riskmatch.schemas import DUMP_LINES_SCHEMA, NEEDS_SCHEMA
from tests.samples import create_df, records, request

VALID_FIELDS = dict(
    zip(NEEDS_SCHEMA.names, "7,40,1,2,0.5,,60,100.0,1,0,0,9".split(","))
)


def line(**overrides: str) -> str:
    return ",".join((VALID_FIELDS | overrides).values())


# Synthetic input lines, mapped to the expected parsed row or rejection reason.
CASES = {
    line(): request(7, 9),
    line(age=" 45.00\t", client_id="9\r"): request(7, 9, age=45),
    line(age="", wealth="-007.50"): request(7, 9, age=None, wealth=-7.5),
    line(id="9223372036854775807.0"): request(2**63 - 1, 9),
    line(age="0" * 40 + "41"): request(7, 9, age=41),
    None: "empty_line",
    "": "empty_line",
    line().replace(",", ";"): "wrong_field_count",
    line(income="60,5"): "wrong_field_count",
    line() + ",": "wrong_field_count",
    line(id=""): "missing_id",
    line(client_id=" "): "missing_client_id",
    line(id="9223372036854775808"): "bad_id",
    line(age="45.5"): "bad_age",
    line(age="2147483648"): "bad_age",
    line(age="+45"): "bad_age",
    line(age="٤٥"): "bad_age",
    line(income="1e3"): "bad_income",
    line(income=".5"): "bad_income",
    line(income="5."): "bad_income",
    line(wealth="NaN"): "bad_wealth",
    line(client_id="9\n"): "bad_client_id",
    ",".join(NEEDS_SCHEMA.names): "bad_id",
}


@pytest.fixture(scope="module")
def parsed(spark) -> dict:
    lines_df = create_df(
        spark,
        DUMP_LINES_SCHEMA,
        ({"line_no": n, "line": text} for n, text in enumerate(CASES)),
    )
    return {row["line"]: row for row in records(parse_lines(lines_df))}


@pytest.mark.parametrize("text", CASES)
def test_line_is_parsed_or_rejected(text, parsed):
    row = {name: parsed[text][name] for name in NEEDS_SCHEMA.names}
    expected = CASES[text]
    if isinstance(expected, str):
        assert (parsed[text]["reason"], row) == (
            expected,
            dict.fromkeys(NEEDS_SCHEMA.names),
        )
    else:
        assert (parsed[text]["reason"], row) == (None, expected)
