"""A small, fully synthetic shop dataset with edge-case values for tests."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

N_ORDERS = 400
# Includes the same name in NFC and NFD form, and two characters whose sort order is reversed in UTF-16.
_EDGE_CASE_TEXTS = [None, "", " ", "São", "Sa\u0303o", "\uff5e", "\U0001f4e6", "a|b"]
_EDGE_CASE_DATES = [
    None,
    "",
    "soon",
    "2018-02-30",
    "2018-02-18 24:00:00",
    "18/02/2018",
    "9999-01-01",
    "2018-02-18\n",
]
_EDGE_CASE_PRICES = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    0.0,
    -0.0,
    -3.125,
    0.005,
    1.005,
    9.001,
    9.002,
    1e15,
]
_LONG_COMMENT = 'so ""good"",\r\n' * 20_000
# Intentionally unusual or malformed CSV exports, as (feed, text) pairs.
_EDGE_CASE_FILES = [
    (
        "shop_reviews",
        'note,order_id,review_comment,review_score\nx,o1,"a, ""b""\nc\\",4.0\n,o2,,\n',
    ),
    (
        "shop_reviews",
        '\ufeff\r\n\r\n"review_score","order_id"\r\n"5","NA"\r\n\r\n"five"," o3"\r\n"-0","o4"',
    ),
    ("shop_reviews", 'order_id,review_score\no5\no6,1,\no7,2,surplus\n,\n""\n \n'),
    (
        "shop_reviews",
        "order_id,review_score\na,2147483647\nb,2147483648\nc,4.5\nd,+4\ne, 4\nf,4.\ng,007\n",
    ),
    (
        "shop_reviews",
        'order_id,review_score\nh,\u0664\ni,"4\n"\nj,1e1\nk,-2147483648.00\n\ufeffl,#N/A\nna,3\n',
    ),
    (
        "shop_reviews",
        f'order_id,review_score,review_comment\no8,1,"{_LONG_COMMENT}"\no9,2,a\u2028b\x85c',
    ),
    ("shop_reviews", "order_id,review_score,price,seller_id\no10,3,free,\n"),
    ("shop_reviews", "order_id,review_score"),
    ("shop_reviews", "Order_id,review_score\no11,5\n"),
    ("shop_reviews", None),
    ("shop_reviews", ""),
    ("shop_reviews", "\ufeff\n\r\n"),
    ("shop_reviews ", "order_id,review_score\no12,5\n"),
    ("", None),
    (
        "shop_order_items",
        'price,seller_id,product_id,order_id\n"12,90",s,p,o\n12,90,s,p,o\n.5,s,null,o\n-0.50,s,p,o',
    ),
    ("shop_products", "product_id,product_photos_qty\np,1\n"),
    ("shop_sellers", "seller_id,seller_city,seller_state\ns\nNone,x,y\n"),
]
_NUMBER_TYPES = {
    "review_score": pa.int32(),
    "item_no": pa.int32(),
    "product_photos_qty": pa.int32(),
    "price": pa.float64(),
    "request_id": pa.int64(),
    "feedback_id": pa.int64(),
    "file_id": pa.int64(),
    "answered_at": pa.timestamp("us"),
    "requested_at": pa.timestamp("us"),
}


def to_arrow_table(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _NUMBER_TYPES.get(name, pa.string()) for name in rows[0]}),
    )


def write_tables(folder: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


class _DataGenerator(Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.1):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def dates(self) -> dict:
        approved_at = datetime(2018, 2, 10) + timedelta(hours=self.randrange(0, 300, 6))
        shipped_at = approved_at + timedelta(
            days=self.mostly(self.randrange(1, 90) / 8, [-1, 0, 49.5, 50])
        )
        estimated_delivery = approved_at + timedelta(
            days=self.mostly(self.randrange(2, 20), [-1, 0, 39.75, 40])
        )
        columns = (
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_estimated_delivery_date",
        )
        return {
            column: self.mostly(
                str(ts),
                [*_EDGE_CASE_DATES, ts.isoformat(), f" {ts} ", str(ts.date())],
                0.06,
            )
            for column, ts in zip(
                columns, (approved_at, shipped_at, estimated_delivery)
            )
        }

    def buyer(self) -> dict:
        unique_id = self.mostly(
            self.mostly(f"u{self.randrange(130)}", ["reseller"], 0.3), _EDGE_CASE_TEXTS
        )
        state = self.mostly(
            self.choice(["SP", "SP", "RJ", "sp", "SP "]),
            [*_EDGE_CASE_TEXTS, *"ABCDEFGHIJKLMNOP"],
            0.15,
        )
        return {"customer_unique_id": unique_id, "customer_state": state}

    def price(self) -> float | None:
        return self.mostly(self.randrange(100, 9000) / 100, _EDGE_CASE_PRICES, 0.15)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 8)


def make_edge_case_tables() -> dict[str, pa.Table]:
    gen = _DataGenerator(7)
    order_ids = [*_EDGE_CASE_TEXTS[1:], *(f"o{index}" for index in range(N_ORDERS))]
    orders = [
        {"order_id": order_id, "customer_id": f"c{order_id}", **gen.dates()}
        for order_id in order_ids[:-10]
    ]
    customers = [
        {
            "customer_id": f"c{order_id}",
            "customer_city": gen.mostly("town", _EDGE_CASE_TEXTS),
            **gen.buyer(),
        }
        for order_id in order_ids
        if gen.random() < 0.97
    ]
    answer_times = [
        None,
        datetime(2022, 5, 1),
        datetime(2022, 12, 31),
        datetime(2023, 1, 1),
        datetime(2023, 7, 1),
    ]
    reviews = [
        {
            "order_id": order_id,
            "review_score": gen.mostly(
                gen.choice([1, 2, 3, 4, 4, 5, 5, 5]), [None, 0, -2, 9]
            ),
            "answered_at": gen.choice(answer_times),
        }
        for order_id in order_ids
        for _ in range(gen.mostly(1, [0, 0, 2, 3], 0.35))
    ]
    items = [
        {
            "order_id": order_id,
            "item_no": item_no,
            "product_id": gen.mostly(f"p{gen.randrange(32)}", ["p0"], 0.3),
            "seller_id": f"s{gen.randrange(6)}",
            "price": gen.price(),
        }
        for order_id in order_ids
        for item_no in range(1, 1 + gen.mostly(gen.randint(1, 3), [0, 0, 0, 25]))
    ]
    # Duplicate orders: their rows deduplicate against the original's, or differ only in a city with the same hash.
    for duplicate_id, city in (("twin", None), ("twin2", None), ("twin3", "")):
        orders.append(
            orders[20] | {"order_id": duplicate_id, "customer_id": duplicate_id}
        )
        customer_fields = {"customer_unique_id": "u1", "customer_state": "SP"}
        customers.append(
            {"customer_id": duplicate_id, "customer_city": city, **customer_fields}
        )
        reviews.append(
            {
                "order_id": duplicate_id,
                "review_score": 5,
                "answered_at": gen.choice(answer_times),
            }
        )
        items += [
            item | {"order_id": duplicate_id, "item_no": item_no}
            for item_no, item in enumerate(items[:12])
        ]
    products = [
        {
            "product_id": f"p{index}",
            "product_category_name": (
                gen.mostly("toys", [None, ""]) if index else "toys"
            ),
            "product_photos_qty": gen.mostly(gen.randint(1, 4), [None]) if index else 1,
        }
        for index in range(30)
    ]
    sellers = [
        {"seller_id": f"s{index}", "seller_city": "port", "seller_state": None}
        for index in range(1, 8)
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": datetime(2023, 12, 25)
            + timedelta(hours=gen.randrange(0, 500, 8)),
            **gen.buyer(),
            "product_photos_qty": gen.mostly(gen.randint(1, 4), [None]),
            "price": gen.price(),
            **gen.dates(),
        }
        for request_id in range(300)
    ]
    feedback = [
        {
            "feedback_id": feedback_id,
            "request_id": gen.randrange(320),
            "review_score": gen.mostly(gen.randint(1, 5), [None, 0, 9]),
            "answered_at": gen.choice(answer_times),
        }
        for feedback_id in range(400)
    ]
    files = [
        {"file_id": file_id, "feed": feed, "csv_text": text}
        for file_id, (feed, text) in enumerate(_EDGE_CASE_FILES)
    ]
    return {
        "shop_orders": to_arrow_table(orders),
        "shop_customers": to_arrow_table(customers),
        "shop_reviews": to_arrow_table(gen.with_repeats(reviews)),
        "shop_order_items": to_arrow_table(gen.with_repeats(items)),
        "shop_products": to_arrow_table(products),
        "shop_sellers": to_arrow_table(sellers),
        "score_requests": to_arrow_table(gen.with_repeats(requests)),
        "request_reviews": to_arrow_table(gen.with_repeats(feedback)),
        "csv_files": to_arrow_table(files),
    }
