"""Synthetic payment history with known patterns for model tests."""

from __future__ import annotations

from pathlib import Path
from random import Random

from tests.awkward_tables import write_tables
from tests.builders import at

DAYS = 120


def write_synthetic_tables(folder: Path) -> None:
    """Write payments with an upward revenue trend, doubled weekend volume, skewed owners and three card segments.

    The ``pan`` prefix identifies the segment. Two days have no payments, and some rows are refunds or mostly null.
    """
    rng, rows = Random(11), []
    for day in sorted(set(range(DAYS)) - {40, 100}):
        txn_count = (10 + day // 6) * (2 if day % 7 >= 5 else 1)
        cards = [(f"regular{rng.randrange(40)}", 100) for _ in range(txn_count)]
        cards += [(f"gone{day}-{n}", 10) for n in range(8) if day < 5]
        cards += [(f"new{day}-{n}", 10) for n in range(8) if day >= DAYS - 5]
        for pan, base_amount in cards:
            amount = round(base_amount * rng.uniform(0.8, 1.2), 2)
            rows.append(
                {
                    "transaction_time": at(rng.randrange(86_400), day),
                    "transaction_amount": amount,
                    "msc": amount / 100,
                    "pan": pan,
                    "terminal_owner": rng.choice(
                        ["large"] * 12 + ["medium"] * 3 + ["", None]
                    ),
                    "department": rng.choice(["cipa", "cipa", "retail"]),
                }
            )
    rows += [
        {},
        {"transaction_amount": 1e9},
        {"transaction_time": at(days=9), "transaction_amount": -90.0},
        rows[0],
    ]
    write_tables(
        folder, card_txns=[row | {"id": row_id} for row_id, row in enumerate(rows)]
    )
