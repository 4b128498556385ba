"""Test payload parsing against Python's JSON parser, using synthetic adversarial inputs."""

from __future__ import annotations

import json

from tallylake.reports.responses import parse_payloads, parse_envelope
from tests import plain
from tests.support import assert_same_rows, table

BACKSLASH = "\\"
PAYLOADS = [
    json.dumps(
        ['{"id_achat": 7}', ' {"id_achat": 7}', {"id_achat": 8, "produit": '{"a'}]
    ),
    json.dumps(['{"id_achat": 7}']).replace("{", f"{BACKSLASH}u007B"),
    '[{"id_achat":1}]],"x":[1',
    '[{"id_achat":1}]]}',
    '{"data":[{"id_achat":1}]}],"x":[{}',
    '{"data":[{"id_achat":1}]},{}',
    f'[{{"id{BACKSLASH}u005Fachat": 9007199254740993.0}}, {{"id_achat": 9.007199254740993e15}}]',
    '{"data":[1, null, [], {"produit": "a,"}, {}], "other": "{"}',
    '{"data": "[1]"}',
]


def plainly_opened(payload):
    try:
        value = json.loads(payload, parse_float=str, parse_int=str)
    except ValueError:
        return "failed", []
    if isinstance(value, list):
        return "array", value
    return "envelope", value["data"] if isinstance(value["data"], list) else []


def test_adversarial_payloads_match_python_json_parser(spark):
    df = table(spark, "n int, payload string", enumerate(PAYLOADS))
    reference = list(map(plainly_opened, PAYLOADS))
    outcomes_df = parse_payloads(df, "payload").select("n", "outcome")
    assert_same_rows(
        outcomes_df, [(n, outcome) for n, (outcome, _) in enumerate(reference)]
    )
    expected = []
    for n, (_, elements) in enumerate(reference):
        for element_no, element in enumerate(elements, 1):
            fields = element if isinstance(element, dict) else {}
            key = plain.identifier(fields.get("id_achat"))
            expected.append((n, element_no, key, fields.get("produit")))
    decoded_df = parse_envelope(
        df, "payload", {"id_achat": "bigint", "produit": "string"}
    )
    assert_same_rows(
        decoded_df.select("n", "element_no", "id_achat", "produit"), expected
    )


def test_single_payload_documents_span_multiple_partitions(spark):
    df = table(spark, "payload string", [(json.dumps([{"a": n} for n in range(500)]),)])
    partitions_df = parse_envelope(df, "payload", {"a": "int"}).selectExpr(
        "spark_partition_id()"
    )
    assert partitions_df.distinct().count() > 1
