"""Parse raw messages into events, and serialise requests into messages.

A payload is well-formed if it is one standard JSON object in UTF-8 whose members `id` and
`client_id` are integer literals that fit in 64 bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmatch.functions.times import to_utc
from riskmatch.schemas import EVENTS_SCHEMA, MESSAGES_SCHEMA

OK = "ok"

_NO_LIMIT = 2**31 - 1
_MAX_VARIANT_DEPTH = 1000

# Fast path for the format that nearly all producers use. Splitting the string is several times
# faster than parsing JSON; every other payload falls back to the full parser.
_IS_FAST_PATH_SQL = r"""
    string(payload) RLIKE r'\A\{"id" ?: ?[1-9][0-9]{0,17}, ?"client_id" ?: ?[1-9][0-9]{0,17}\}\z'
"""

_JSON_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'

# The parser rejects keys of over 50,000 characters, and the limit is not configurable. Long strings
# are never needed here, so valid ones are emptied in any payload large enough to hold such a key.
_PAYLOAD_TEXT_SQL = rf"""
    if(length(payload) < 50000, string(payload), regexp_replace(string(payload),
        r'\G([^"]*+)"(?:({_JSON_CHAR_PATTERN}{{0,99}}+)"|{_JSON_CHAR_PATTERN}*+")', '$1"$2"'))
"""

# Without variants, the parser skips a value of the wrong type and keeps the value of an earlier
# duplicate key. To prevent that, each member is preceded by a null member with the same key.
_SANITISED_TEXT_SQL = rf"""
    regexp_replace({_PAYLOAD_TEXT_SQL},
        r'\G((?:[^"]++|"{_JSON_CHAR_PATTERN}*+"(?!\s*+:))*+)("{_JSON_CHAR_PATTERN}*+")', '$1$2:null,$2')
"""


def _items(text_sql: str, member_type: str, depth: int) -> str:
    # `from_json` ignores trailing content after the first value. To detect it, parse the payload as
    # the first element of an array whose second element is a sentinel holding the payload's hash.
    return f"""from_json(
        concat('[', {text_sql}, ',{{"id":', xxhash64(payload), '}}]'),
        'array<struct<id: {member_type}, client_id: {member_type}>>',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
            'maxNumLen', '{_NO_LIMIT}', 'maxNestingDepth', '{depth}'))"""


def _is_fully_parsed(items_col: str) -> str:
    return f"size({items_col}) = 2 AND try_cast(get({items_col}, 1).id AS BIGINT) = xxhash64(payload)"


_NEEDS_PARSING_SQL = "NOT _usual AND is_valid_utf8(string(payload))"

# A variant preserves the JSON type, which distinguishes 6 from "6" and 6.0. Variants are built
# recursively, though, so a payload that may be nested too deeply is reparsed without them.
_ITEMS_SQL = f"if({_NEEDS_PARSING_SQL}, {_items(_PAYLOAD_TEXT_SQL, 'variant', _MAX_VARIANT_DEPTH)}, NULL)"
_DEEP_ITEMS_SQL = f"""
    if({_NEEDS_PARSING_SQL} AND length(payload) > {_MAX_VARIANT_DEPTH}
           AND ({_is_fully_parsed('_items')}) IS NOT TRUE,
       {_items(_SANITISED_TEXT_SQL, 'bigint', _NO_LIMIT)}, NULL)
"""

_FIELDS_SQL = f"""
    CASE WHEN _usual THEN struct(
        bigint(substring_index(substring_index(string(payload), ',', 1), ':', -1)) AS id,
        bigint(substring_index(substring_index(string(payload), ':', -1), '}}', 1)) AS client_id)
    WHEN {_is_fully_parsed('_items')} THEN struct(
        if(schema_of_variant(get(_items, 0).id) = 'BIGINT',
           try_cast(get(_items, 0).id AS BIGINT), NULL) AS id,
        if(schema_of_variant(get(_items, 0).client_id) = 'BIGINT',
           try_cast(get(_items, 0).client_id AS BIGINT), NULL) AS client_id)
    WHEN {_is_fully_parsed('_deep_items')} THEN get(_deep_items, 0)
    END
"""


def decode(messages_df: DataFrame) -> DataFrame:
    """Add `id`, `client_id` and a `status` of 'ok', 'bad_id' or 'bad_client' to each message.

    Both ids are null unless the status is 'ok'. Malformed payloads never raise an error.
    """
    return _with_parsed_fields(messages_df).selectExpr(
        *messages_df.columns,
        "if(client_id IS NULL, NULL, id) AS id",
        "if(id IS NULL, NULL, client_id) AS client_id",
        f"if(id IS NULL, 'bad_id', if(client_id IS NULL, 'bad_client', '{OK}')) AS status",
    )


def parse_events(messages_df: DataFrame) -> DataFrame:
    """Return the well-formed messages as (seq, sent_at, id, client_id)."""
    has_both_ids = "id IS NOT NULL AND client_id IS NOT NULL"
    return (
        _with_parsed_fields(messages_df)
        .where(has_both_ids)
        .selectExpr(*EVENTS_SCHEMA.names)
    )


def get_malformed_messages(messages_df: DataFrame) -> DataFrame:
    """Return the malformed messages with their raw payload and rejection `reason`."""
    return rejected(
        decode(messages_df.where(f"payload IS NULL OR NOT {_IS_FAST_PATH_SQL}"))
    )


def rejected(decoded_df: DataFrame) -> DataFrame:
    """Like `get_malformed_messages`, for messages that are already decoded."""
    return decoded_df.where(f"status != '{OK}'").selectExpr(
        *MESSAGES_SCHEMA.names, "status AS reason"
    )


def requests_to_messages(requests_df: DataFrame) -> DataFrame:
    """Serialise each request as a message. Ids follow insertion order, so they also serve as `seq`."""
    return requests_df.select(
        F.col("id").alias("seq"),
        to_utc("current_timestamp()").alias("sent_at"),
        F.encode(F.to_json(F.struct("id", "client_id")), "UTF-8").alias("payload"),
    )


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Return messages as (id, client_id, payload), with the payload cast to a string."""
    return decode(messages_df).selectExpr(
        "id", "client_id", "string(payload) AS payload"
    )


def _with_parsed_fields(messages_df: DataFrame) -> DataFrame:
    # The generator stops later filters from reparsing the payload; see `with_columns_no_pushdown`.
    return (
        messages_df.selectExpr("*", f"{_IS_FAST_PATH_SQL} AS _usual")
        .selectExpr("*", f"{_ITEMS_SQL} AS _items")
        .selectExpr("*", f"{_DEEP_ITEMS_SQL} AS _deep_items")
        .selectExpr(*messages_df.columns, f"inline(array({_FIELDS_SQL}))")
    )
