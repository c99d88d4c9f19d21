"""Request body parsing matches a strict JSON parser. All bodies are synthetic, and many are deliberately malformed."""

import json
import random

from pyspark.sql import functions as F

from semblance.functions.requests import extract_image_ids, build_request_body
from tests import brute_force
from tests.helpers import rows

VALUES = r"""0 -0 42 -7 007 +1 4.0 4. 1e2 1E+2 1e999 "42" "" true null NaN Infinity [1] {"image_id":1} 0x1 '1'
    999999999999999999 9223372036854775807 9223372036854775808 -9223372036854775808 -9223372036854775809 ٤٢""".split()
RECORDS = r"""{} 3 null "x" [{"image_id":4}] "{\"image_id\":5}" "{\u0022_image_id\u0022:5}" {"image\u005fid":6}
    {"Image_ID":7} {"_image_id":7} {"image_id":1,"image_id":"x"} {"image_id":"x","image_id":2} {image_id:8}
    {"a":{"image_id":9}} {"a":{"b":1,"b":2},"image_id":3} {"a":"\\","image_id":10} {"a":"\x"} {"image_id":1,}""".split()
ENVELOPES = [
    '{"dataframe_records": [%s]}',
    '{"trace": "a1", "dataframe_records": [%s, {"remark": "Zoë", "image_id": 2, "image_i": "}]"}], "b": ""}',
    '{"dataframe_records":[{"image_id":1},%s,{"image_id":1}]}',
    '\n\t{ "note" : "Zoë 🫖" ,\r\n "dataframe_records" : [ %s ] }\n',
]
FULL_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "[]",
        "{}",
        '"x"',
        '[{"dataframe_records": []}]',
        "{'dataframe_records': []}",
    ),
    *(
        f'{{"dataframe_records": {value}}}'
        for value in ("[]", "null", '"[]"', '""', "{}", "3", "[1,]", "[,]")
    ),
    *(
        '{"dataframe_records": [1]}' + tail
        for tail in (" x", "]", ",{}", "{}", ',{"last":true}]', "\0", "//", "\f")
    ),
    '{"dataframe_records": [1], "dataframe_records": 3}',
    '{"dataframe_records": [1], "dataframe_records": null}',
    '{"dataframe_records": 3, "dataframe_records": [{"image_id": 1}]}',
    '{"dataframe_records": [{"image_id": 1}], "dataframe_records": "x"}',
    '{"Dataframe_Records": []}',
    '{"dataframe_records": [], "note": "a\nb"}',
    '\ufeff{"dataframe_records": []}',
    json.dumps(
        {"dataframe_records": [{"image_id": image_id} for image_id in range(20_000)]}
    ),
    json.dumps({"note": '"\\' * 50_000, "dataframe_records": [{"image_id": 1}]}),
]


def assert_strict_parsing(spark, bodies):
    df = spark.createDataFrame([(body,) for body in bodies], "body string")
    parsed = rows(df.select("body", extract_image_ids(F.col("body"))))
    assert [
        (body, ids) for body, ids in parsed if ids != brute_force.parse_record_ids(body)
    ] == []


def test_edge_case_bodies_match_strict_parser(spark):
    records = [*RECORDS, *(f'{{"image_id": {value}}}' for value in VALUES)]
    assert_strict_parsing(
        spark,
        [
            *FULL_BODIES,
            *(envelope % record for envelope in ENVELOPES for record in records),
        ],
    )


def test_fuzzed_bodies_match_strict_parser(spark):
    rng, bodies = random.Random(0), []
    for _ in range(5000):
        body = rng.choice(ENVELOPES) % rng.choice([*RECORDS, '{"image_id": 42}'])
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(body) + 1)
            body = (
                body[:offset]
                + rng.choice(["", *'{}[]",:\\ 0-.e'])
                + body[offset + rng.randrange(3) :]
            )
        bodies.append(body)
    assert_strict_parsing(spark, bodies)


def test_request_body_round_trips(spark):
    df = spark.createDataFrame(
        [([42],), ([],), ([-1, 2**63 - 1, -1],)], "ids array<bigint>"
    )
    assert all(
        ids == parsed
        for ids, parsed in rows(
            df.select("ids", extract_image_ids(build_request_body("ids")))
        )
    )
