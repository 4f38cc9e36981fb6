"""Copy the sample tables and inject the edge cases their data contracts allow. All injected values are synthetic.

A third of the rows are skewed to one hot key or timestamp; others get nulls, NaN, unusual IDs, duplicates, and
timestamps exactly on window boundaries. Finally, the row order is randomized.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq

from funnelcast import schemas
from funnelcast.plans.events import EVENT_TYPES
from tests.support import at, make_message, collect_records, write_table

EDGE_CASE_IDS = (None, "", " ", "hot", "HOT", "hot ", "é", "😀", "￿")
EDGE_CASE_NUMBERS = (None, math.nan, 0.0, -0.0, -3.5)
EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "2024-02-30 00:00:00",
    "2024-1-2 03:04:05",
    "2024-01-02 03:04:05\n",
    "2024-01-02 24:00:00",
)
BOUNDARY_TIMESTAMPS = [
    at(days=day, hours=hour) for day in (-362, -6, -4, 0, 1, 2, 3) for hour in (0, -6)
]


class EdgeCaseInjector:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def vary(
        self, rows: list[dict], column: str, fraction: float, values: Sequence[Any]
    ) -> None:
        for row in rows:
            if self.random.random() < fraction:
                row[column] = self.random.choice(values)

    def heat(self, rows: list[dict], *columns: str) -> None:
        for column in columns:
            self.vary(rows, column, 1 / 3, ["hot"])
            self.vary(rows, column, 0.1, EDGE_CASE_IDS)

    def repeat(self, rows: list[dict]) -> None:
        rows += [
            dict(row)
            for row in self.random.sample(rows, len(rows) // 20)
            + rows[:1] * (len(rows) // 4)
        ]

    def export_times(self, rows: list[dict], column: str) -> None:
        self.vary(rows, column, 0.25, ["2024-06-01 00:00:00"])
        self.vary(
            rows,
            column,
            0.15,
            [f"{timestamp:%Y-%m-%d %H:%M:%S}" for timestamp in BOUNDARY_TIMESTAMPS],
        )
        self.vary(rows, column, 0.05, EDGE_CASE_TIMESTAMPS)

    def shop_orders(self, rows: list[dict]) -> None:
        self.export_times(rows, "order_purchase_timestamp")
        self.vary(rows, "customer_id", 0.15, [None, "unknown", rows[0]["customer_id"]])

    def shop_order_items(self, rows: list[dict]) -> None:
        self.heat(rows, "product_id", "seller_id")
        self.vary(rows, "price", 0.15, EDGE_CASE_NUMBERS)
        self.vary(rows, "order_item_id", 0.2, [1])
        self.repeat(rows)

    def shop_customers(self, rows: list[dict]) -> None:
        self.heat(rows, "customer_unique_id")

    def shop_reviews(self, rows: list[dict]) -> None:
        self.export_times(rows, "review_creation_date")
        self.vary(rows, "review_score", 0.15, [None, 0, 9])
        self.vary(rows, "review_id", 0.3, EDGE_CASE_IDS[1:])
        self.repeat(rows)

    def shop_sessions(self, rows: list[dict]) -> None:
        self.heat(rows, *schemas.PARENT_IDS)
        self.vary(rows, "session_id", 0.15, ["hot"] * 9 + list(EDGE_CASE_IDS[1:]))
        self.vary(rows, "session_ts", 0.3, BOUNDARY_TIMESTAMPS + [at(microseconds=120)])
        self.vary(rows, "session_cart_value", 0.15, EDGE_CASE_NUMBERS)
        self.vary(rows, "session_page_views", 0.05, [0, -2])
        rows[:] = {(row["session_id"], row["session_ts"]): row for row in rows}.values()
        self.repeat(rows)

    def event_messages(self, rows: list[dict]) -> None:
        choose = self.random.choice
        for row in rows:
            if self.random.random() < 0.45:
                timestamp = at(
                    minutes=30 * self.random.randrange(144),
                    microseconds=choose([0, 0, 1]),
                )
                session_id = choose(["hot"] * 30 + list(EDGE_CASE_IDS))
                parent_ids = {
                    name: choose(EDGE_CASE_IDS[1:]) for name in schemas.PARENT_IDS
                }
                price = choose([-20, -7.5, -1, 0, "2.5", 4, 10])
                row["payload"] = make_message(
                    0,
                    session_id,
                    choose(EVENT_TYPES),
                    timestamp,
                    price=price,
                    **parent_ids,
                )["payload"]
        valid = make_message(0, "s", "page_view", at())["payload"]
        malformed = [
            valid + "x",
            f"[{valid}]",
            valid * 2,
            valid[:-1] + ",}",
            " { } ",
            json.dumps(valid),
            f" {valid}\n",
        ]
        self.vary(rows, "payload", 0.04, malformed)
        self.vary(rows, "received_at", 0.1, BOUNDARY_TIMESTAMPS[6:])

    def score_requests(self, rows: list[dict]) -> None:
        self.heat(rows, *schemas.PARENT_IDS)
        self.vary(rows, "session_id", 0.4, EDGE_CASE_IDS[1:])
        self.vary(rows, "requested_at", 0.4, BOUNDARY_TIMESTAMPS)
        self.vary(
            rows,
            "features",
            0.1,
            [[], [("other", 1.0)], [("checkout_started", math.nan)]],
        )

    def request_log(self, rows: list[dict]) -> None:
        rows[:] = {row["call_id"]: row for row in rows}.values()
        self.heat(rows, "session_id")
        self.vary(
            rows,
            "ts",
            0.4,
            [at(days=1, seconds=5 * step) for step in range(-12, 12)]
            + BOUNDARY_TIMESTAMPS[6:],
        )
        self.vary(
            rows, "latency_seconds", 0.4, [0.0, 4e-7, 0.005, 5.0, 10.0, 60.0, 400.0]
        )
        self.vary(
            rows, "probability", 0.3, [*EDGE_CASE_NUMBERS, 0.1, 0.5, 1.0, math.inf]
        )
        self.vary(rows, "status", 0.1, ["error", "ERROR", ""])
        self.repeat(rows)

    def store_replies(self, rows: list[dict]) -> None:
        texts = [
            "1d",
            "0x10",
            "1e999",
            "\t2",
            " 3 ",
            ".5",
            "5.",
            "-0",
            "+1E2",
            "٣",
            "1_0",
            "Infinity",
            "4\n",
        ]
        for feature in schemas.FEATURES:
            self.vary(rows, feature, 0.15, [[text] for text in texts])
        self.vary(
            rows,
            "error_message",
            0.1,
            ["", "ERROR 61", "error  61", "a\nConnecting To b"],
        )

    def feature_rows(self, rows: list[dict]) -> None:
        self.vary(rows, "session_ts", 1 / 3, [at(days=-100)])
        self.vary(
            rows, "session_cart_value", 0.2, [*EDGE_CASE_NUMBERS, math.inf, -math.inf]
        )
        self.vary(
            [row for row in rows if row["session_ts"] >= at(days=-100)],
            "user_avg_order_value",
            1,
            [None],
        )

    def drift_baseline(self, rows: list[dict]) -> None:
        self.vary(rows, "session_cart_value", 0.1, [*EDGE_CASE_NUMBERS, math.inf])
        self.vary(rows, "seller_avg_review_score", 1, [None, math.nan])
        self.vary(rows, "checkout_started", 1, [1.0])


def write_edge_case_dataset(source_dir: Path, output_dir: Path, seed: int = 1) -> None:
    injector = EdgeCaseInjector(seed)
    for table_name in schemas.SCHEMAS:
        rows = collect_records(pq.read_table(source_dir / f"{table_name}.parquet"))
        inject: Callable[[list[dict]], None] = getattr(injector, table_name)
        inject(rows)
        injector.random.shuffle(rows)
        write_table(output_dir, table_name, rows)
