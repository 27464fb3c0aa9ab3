"""Small input tables covering edge cases. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import json
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from paylens.sources.catalog import input_path
from paylens.sources.schemas import INPUT_TABLES, TRANSACTIONS
from tests.builders import make_arrow_table, at, make_dump_line, make_message

_TEXT_VALUES = {
    "transaction_id": ["TX1", "TX2", "", None],
    "status": ["200", "200", "200", "500", "", None],
    "pan": ["111111XX01"] * 6
    + ["111111XX02", "222222XX03", "333333XX04", "UNKNOWN", "12", "", None],
    "scheme": ["VERVE", "VERVE", "verve", "VISA", "UNKNOWN", None],
    "merchant_id": ["HOT"] * 5 + ["M1", "M2", "m2", "M3", "UNKNOWN", "", None],
    "terminal_id": ["T1", "T2", "T3", "", None],
    "terminal_owner": [
        "Big Ltd",
        "Big Ltd",
        'O, "quoted"',
        "Café",
        "Café",
        "～",
        "😀",
        "",
        None,
    ],
    "terminal_country": ["NG", "nigeria", " NG", "US", "US", "NA", "None", "", None],
    "issuer_country": ["GB", "", None, None],
    "department": ["cipa", "cipa", "CIPA", "retail", "", None],
    "dispute_id": ["D1", "", None, None, None, None],
    "acquirer_institution_id": ["A1", "A2", "A3", "", None],
    "issuer_institution_id": ["I1", "I2", "UNKNOWN", "", None],
}
_SECONDS = [
    0,
    0,
    1,
    59.999999,
    60,
    60.000001,
    120,
    599,
    600,
    630,
    3_600,
    86_340,
    86_399.999999,
]
_DAYS = [*range(-3, 9), 31, 32, 39, 62, 63, 64, 120, 121]
_TIME_TEXTS = [
    "2026-04-03",
    "2026-04-03 09:15:07",
    "2026-03-08T02:30:00.5Z",
    "04/03/2026 09:15",
    "03 Apr 2026 09:15:07",
    "2026-04-03 09:15:07.123456",
    "",
    "NA",
    "2026-02-30",
    "2026-04-03 24:00:00",
    " 2026-04-03",
    "2026-04-03 09:15:07.1234567",
]
_NUMBER_TEXTS = [
    "12.5",
    "-3",
    "1.2E+03",
    '"12,500.00"',
    "",
    "nan",
    "1e999",
    ".5",
    "5.",
    "0x10",
    " 7",
    "1d",
]


def write_edge_case_tables(folder: Path) -> None:
    rng = Random(7)
    tables = {
        "card_txns": _make_payments(rng),
        "dump_lines": _make_dump_lines(rng),
        "txn_messages": _make_messages(rng),
        "route_requests": _make_route_requests(rng),
        "feature_lookups": _make_feature_lookups(rng),
        "insight_log": _make_log_entries(),
        "insight_archives": _make_archives(),
        "alert_templates": _templates(),
    }
    write_tables(folder, **tables)


def write_tables(folder: Path, **tables: list[dict]) -> None:
    """Write every input table. Tables not provided are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            input_path(str(folder), name),
        )


def _random_text_fields(rng: Random) -> dict:
    return {name: rng.choice(values) for name, values in _TEXT_VALUES.items()}


def _random_timestamp(rng: Random):
    return at(rng.choice(_SECONDS), rng.choice(_DAYS))


def _random_amount(rng: Random) -> float | None:
    return rng.choice(
        [
            500.0,
            500.0,
            -500.0,
            0.0,
            None,
            12_500_000.0,
            rng.randrange(1, 4_000_000) / 100,
        ]
    )


def _make_payments(rng: Random) -> list[dict]:
    def make_payment() -> dict:
        return _random_text_fields(rng) | {
            "transaction_time": _random_timestamp(rng) if rng.random() > 0.05 else None,
            "settlement_date": rng.choice([at(days=9), None]),
            "due_date": rng.choice([at(days=rng.randrange(100, 500)), None, None]),
            "transaction_amount": _random_amount(rng),
            "amount_due_merchant": _random_amount(rng),
            "msc": rng.choice([10.1, 10.1, 3.0, None]),
            "is_bespoke": rng.choice([True, False, None]),
        }

    rows = [make_payment() for _ in range(500)]
    rows += [
        make_payment() | {"pan": f"444444XX{n % 40}", "merchant_id": f"R{n % 50}"}
        for n in range(100)
    ]
    rows += [
        make_payment() | {"pan": "555555XX05", "scheme": rng.choice(["VISA", None])}
        for _ in range(11)
    ]
    null_time_keys = dict.fromkeys(["pan", "merchant_id", "terminal_owner"], "untimed")
    rows += [make_payment() | null_time_keys | {"transaction_time": None}]
    rows += [
        make_payment()
        | {"transaction_time": at(60), "pan": "111111XX01", "merchant_id": "HOT"}
    ] * 300
    return [
        row | {"id": row_id}
        for row, row_id in zip(rows, rng.sample(range(-200, 2_000), len(rows)))
    ]


def _make_dump_lines(rng: Random) -> list[dict]:
    def make_record() -> str:
        return make_dump_line(
            id=rng.choice(
                [str(rng.randrange(1_950, 2_050))] * 8 + ["", "1.0", "+7", str(2**63)]
            ),
            transaction_time=rng.choice(_TIME_TEXTS),
            settlement_date=rng.choice(_TIME_TEXTS),
            due_date=rng.choice(_TIME_TEXTS),
            transaction_amount=rng.choice(_NUMBER_TEXTS),
            msc=rng.choice(_NUMBER_TEXTS),
            status=rng.choice(["200", "200.0", "200.00", "OK.0", '"NULL"', "Null"]),
            terminal_owner=rng.choice(
                [
                    '"A, ""B"""',
                    '""""',
                    '""',
                    " padded ",
                    '" x "',
                    "back\\",
                    '"a\\"',
                    "#1",
                ]
            ),
            is_bespoke=rng.choice(["True", "FALSE", "yes", '"true"', ""]),
        )

    malformed = [
        "",
        ",".join(TRANSACTIONS.names),
        "id",
        '"id",x',
        "1,2",
        make_dump_line(id="1") + ",",
        " ",
    ]
    malformed += [make_dump_line(id="1", pan=text) for text in ('a"b', '"a"b', '"open')]
    lines = [make_record() for _ in range(300)] + malformed
    dump_days = [rng.randrange(3) for _ in lines]
    return [
        {
            "line_id": line_id,
            "dump_file": f"night_{day}.csv",
            "dump_date": at(days=day).date(),
            "line_text": text,
        }
        for line_id, (text, day) in enumerate(zip(lines, dump_days))
    ]


def _make_messages(rng: Random) -> list[dict]:
    rows = []
    for message_id in rng.sample(range(1_000), 400):
        paid = rng.choice(_SECONDS) + 86_400 * rng.choice([125, 126])
        fields = _random_text_fields(rng) | {
            "transaction_amount": rng.choice(
                [_random_amount(rng)] * 9 + ["750.5", "12,500", True]
            ),
            "status": rng.choice([200, "200", 500, None]),
            "msc": rng.choice([2.5, "1.5", "n/a", None]),
            "derived_vol_deviation": rng.choice([None, None, 0.2, -0.25, "0.3"]),
            "derived_val_deviation": rng.choice([None, None, None, 0.21, "high"]),
            "device": {"pan": "ignored"},
        }
        delay = rng.choice([0, 0, 0, 1, -120, 3_600, 3_600.000001, 90_000])
        rows.append(make_message(message_id, paid + delay, paid, **fields))
    valid_json = rows[0]["payload"]
    malformed = [
        None,
        "",
        "null",
        "[]",
        "{}",
        valid_json[:-1],
        valid_json + " x",
        valid_json + valid_json,
        f"[{valid_json}]",
        '{"transaction_time":5}',
    ]
    rows += [
        make_message(1_000 + n, 86_400 * 125 + n) | {"payload": text}
        for n, text in enumerate(malformed)
    ]
    return rows + rows[::7]


def _make_route_requests(rng: Random) -> list[dict]:
    rows = [
        {
            "request_id": request_id,
            "requested_at": _random_timestamp(rng),
            "issuer_id": rng.choice(["I1", "I2", "I9", "NaN", "", None]),
            "scheme": rng.choice(["VERVE", "verve", "VISA", "AMEX", "nan", None]),
            "alpha": rng.choice([None, None, 0.0, 1.0, 0.5, -2.0, 3.5]),
        }
        for request_id in range(300)
    ]
    return rows + rows[::9]


def _make_feature_lookups(rng: Random) -> list[dict]:
    rows = [
        {
            "lookup_id": lookup_id,
            "merchant": rng.choice([*_TEXT_VALUES["merchant_id"], "nobody"]),
            "cardholder": rng.choice([*_TEXT_VALUES["pan"], "nobody"]),
            "event_timestamp": (
                _random_timestamp(rng) + timedelta(hours=rng.choice([0, 1, 24, 48]))
                if lookup_id % 20
                else None
            ),
        }
        for lookup_id in range(300)
    ]
    return rows + rows[::9]


def _make_log_entries() -> list[dict]:
    payloads = [
        '{"title": "caf\\u00e9"}',
        '{"transaction_amount": 5, "data": {"title": "x"}}',
        '{"a": 1',
        "[]",
        None,
    ]
    insight_types = ["FRAUD_ANOMALY", "CHURN_ALERT", "", "a/b=c", None, "FRAUD_ANOMALY"]
    return [
        {
            "entry_id": 90 - 3 * n,
            "insight_type": insight_types[n % 6],
            "payload": payloads[n % 5],
            "logged_at": at(n),
        }
        for n in range(30)
    ]


def _make_archives() -> list[dict]:
    data = {"title": "é", "nested": {"x": [1, None]}}
    entry = {"type": "CHURN_ALERT", "data": data, "timestamp": "2025-01-02T03:04:05"}
    valid_json = json.dumps(
        [entry, entry, {}, {"timestamp": "soon", "data": {"transaction_id": "TX9"}}],
        indent=4,
    )
    texts = [
        valid_json,
        valid_json[:-2],
        valid_json + "]",
        "[]",
        "",
        json.dumps(entry),
        json.dumps([entry, 5]),
        json.dumps([entry]),
    ]
    return [
        {"archive_id": archive_id, "file_text": text}
        for archive_id, text in enumerate(texts)
    ]


def _templates() -> list[dict]:
    template_keys = [
        ("VOLUME", category)
        for category in ("GENERAL", "TERMINALS", "CARDS", "CHANNELS")
    ]
    template_keys.append(("VALUE", "GENERAL"))
    return [
        {
            "alert_type": alert_type,
            "category": category,
            "prompt": f"{alert_type} {category}!",
            "description": category.lower(),
        }
        for alert_type, category in template_keys
    ]
