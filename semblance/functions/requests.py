"""Request bodies, such as ``{"dataframe_records": [{"image_id": 42}]}``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fast path: most bodies request a single id in exactly this format, so it can be extracted by position.
_BEFORE_ID = '{"dataframe_records": [{"image_id": '
_AFTER_ID = "}]}"
_ID = "(?:0|[1-9][0-9]{0,17})"
_SINGLE_BODY = rf"\A\Q{_BEFORE_ID}\E{_ID}\Q{_AFTER_ID}\E\z"

# Regex path: nearly all other bodies have an integer id in every record, and any extra fields are escape-free strings.
_EXTRA_STRING_FIELD = r'"(?!image_id"|dataframe_records")\w++": ?"[^"\\\x00-\x1f]*+"'
_PLAIN_RECORD = rf'\{{(?:{_EXTRA_STRING_FIELD}, ?)*+"image_id": ?{_ID}(?:, ?{_EXTRA_STRING_FIELD})*+\}}'
_PLAIN_LIST = rf"\[{_PLAIN_RECORD}(?:, ?{_PLAIN_RECORD})*+\]"
_PLAIN_BODY = rf'\A\{{(?:{_EXTRA_STRING_FIELD}, ?)*+"dataframe_records": ?{_PLAIN_LIST}(?:, ?{_EXTRA_STRING_FIELD})*+\}}\z'

# Fallback: parse one nesting level at a time, keeping values as JSON text, so that a type mismatch
# does not affect other values and the last occurrence of a duplicate key is used. As text, "7" and 7
# would be indistinguishable, so every string, including keys, is first prefixed with an underscore.
_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_REQUEST_SCHEMA = "struct<_dataframe_records: string, last: boolean>"
_RECORD_SCHEMA = "struct<_image_id: string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def extract_image_ids(body: Column) -> Column:
    """Extract an array with each record's ``image_id``, using null where it is not an integer in bigint range.

    The array itself is null unless the body is a single strict JSON object whose ``dataframe_records`` is a list.
    """
    single_id = F.array(
        F.substring(
            body,
            len(_BEFORE_ID) + 1,
            F.octet_length(body) - len(_BEFORE_ID + _AFTER_ID),
        )
    )
    regex_ids = F.regexp_extract_all(body, F.lit('"image_id": ?([0-9]++)'))
    return (
        F.when(body.rlike(_SINGLE_BODY), single_id.cast("array<bigint>"))
        .when(body.rlike(_PLAIN_BODY), regex_ids.cast("array<bigint>"))
        .otherwise(_parse_image_ids(body))
    )


def build_request_body(image_ids: Column | str) -> Column:
    """Build a JSON request body from an array of image ids."""
    records = F.transform(
        image_ids, lambda image_id: F.struct(image_id.alias("image_id"))
    )
    return F.to_json(F.struct(records.alias("dataframe_records")))


def _parse_image_ids(body: Column) -> Column:
    # from_json ignores content after the first value. To require exactly one value, wrap the body in an
    # array followed by a sentinel. The body cannot forge the sentinel because its keys are prefixed.
    wrapped = F.concat(
        F.lit("["), F.regexp_replace(body, _STRING, '"_$1"'), F.lit(',{"last":true}]')
    )
    parsed = F.from_json(wrapped, f"array<{_REQUEST_SCHEMA}>", _STRICT_JSON_OPTIONS)
    records = F.from_json(
        F.transform(F.array(parsed), _extract_records_json)[0], "array<string>"
    )
    return F.transform(
        records,
        lambda record: F.from_json(record, _RECORD_SCHEMA)["_image_id"].try_cast(
            "bigint"
        ),
    )


def _extract_records_json(parsed: Column) -> Column:
    return F.when(
        (F.array_size(parsed) == 2) & F.get(parsed, 1)["last"],
        F.get(parsed, 0)["_dataframe_records"],
    )
