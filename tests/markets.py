"""Small marketplace test datasets. All ids, locations, reviews and classifier responses are synthetic."""

import json
import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ordersight.sources.schemas import SCHEMAS, STRING_TIMESTAMP_COLUMNS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

KEYWORDS = {
    1: ["atrasou", "Atrasou", "nunca chegou"],
    2: ["faltou", None, ""],
    3: ["outra cor", "a+b (c)"],
    4: ["não liga", "trincado"],
    5: ["2.ª linha", "\\Eco"],
    6: ["frágil"],
    7: [],
    8: ["horrível"],
}
PHRASES = [
    *(
        "atrasou",
        "NUNCA CHEGOU",
        "nunca  chegou",
        "faltou",
        "faltou2",
        "desfaltou",
        "outra cor",
        "a+b (c)",
        "aab c",
    ),
    *(
        "NÃO LIGA",
        "trincado",
        "2.ª linha",
        "2xª linha",
        "\\eco",
        "frágil",
        "fragil",
        "fra\u0301gil",
        "horrível",
    ),
    *('disse "oi", e\nsumiu', "müde", "😡", "𝐀faltou", "para", "vendedor\r\n", "até"),
]
UNPARSEABLE_TIMESTAMPS = [
    *(
        "",
        "sem data",
        "2023-02-30 10:00:00",
        "0000-01-01 00:00:00",
        "2023-05-11 24:00:00",
        "2023-05-11T10:00:00",
    ),
    *("2023-05-11", "2023-05-11 10:00:00\n", "2023-5-1 1:00:00", "2023-05-11 10:00:60"),
]
# This wall-clock time does not exist in the time zone of the test session.
DST_GAP_TIMESTAMP = datetime(2023, 3, 12, 2, 30)


def write_table_file(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write source table rows to a Parquet file, filling missing columns with nulls."""
    fields = [
        (name, _ARROW_TYPES["string" if name in STRING_TIMESTAMP_COLUMNS else dtype])
        for name, dtype in SCHEMAS[table].items()
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(fields)), path)


def write_market(
    data_dir: Path, without: Sequence[str] = (), **tables: Sequence[dict]
) -> str:
    """Write all source tables except those in ``without``. Tables with no rows provided are written empty."""
    for table in SCHEMAS:
        if table not in without:
            write_table_file(
                data_dir / f"{table}.parquet", table, tables.get(table, [])
            )
    return str(data_dir)


def make_edge_case_tables(
    n_orders: int = 1_500, seed: int = 1
) -> dict[str, list[dict]]:
    """Generate tables with nulls, NaNs, ties, duplicates, orphaned keys and one high-volume, high-risk seller."""
    rng = random.Random(seed)
    tables: dict[str, list[dict]] = {table: [] for table in SCHEMAS}

    def add_row(table: str, *values) -> None:
        tables[table].append(dict(zip(SCHEMAS[table], values)))

    def maybe_corrupt(value, *edge_cases):
        return rng.choice([None, *edge_cases]) if rng.random() < 0.07 else value

    def skewed_key(prefix: str, n: int) -> str:
        return f"{prefix}{0 if rng.random() < 0.35 else rng.randrange(n)}"

    def random_city_state() -> tuple:
        return maybe_corrupt(
            rng.choice(["vila", "Vila", "vila ", "ébano", "ｚ", "𝐀"]), ""
        ), maybe_corrupt(skewed_key("S", 4))

    def noisy_timestamp_str(timestamp: datetime):
        return maybe_corrupt(
            f"{timestamp:%Y-%m-%d %H:%M:%S}",
            f"  {DST_GAP_TIMESTAMP} ",
            *UNPARSEABLE_TIMESTAMPS,
        )

    def random_amount():
        return maybe_corrupt(
            rng.choice([10.0, 50.0, rng.randrange(4, 2_000) / 4]), math.nan, 0.0, -5.0
        )

    for i in range(6):
        add_row(
            "category_translation",
            f"c{i}",
            ["toys", "tools", "unknown", "Zoo", "zoo", "toys"][i],
        )
    for i in range(58):
        add_row("products", f"p{i}", maybe_corrupt(f"c{i % 7}", "NA"), 10, None, 200)
    for i in range(28):
        add_row(
            "sellers", f"s{i}", maybe_corrupt(rng.randrange(22)), *random_city_state()
        )
    for _ in range(400):
        zip_prefix = rng.randrange(20)
        coordinates = [
            (
                None
                if zip_prefix == 7
                else maybe_corrupt(-zip_prefix - rng.randrange(3) / 4, math.nan)
            )
            for _ in range(2)
        ]
        add_row("geolocation", zip_prefix, *coordinates, *random_city_state())
    tables["geolocation"] += tables["geolocation"][:90]
    for category, keywords in KEYWORDS.items():
        add_row(
            "complaint_taxonomy",
            category,
            f"kind {category}",
            f"tipo {category}",
            "Made up.",
            keywords,
        )

    review_seqs, log_seqs = (
        iter(rng.sample(range(20 * n_orders), 5 * n_orders)) for _ in range(2)
    )
    order_ids = [f"o{i}" for i in rng.sample(range(10 * n_orders), n_orders)]
    for order_id in order_ids:
        order_date = datetime(2022, 6, 1) + timedelta(
            days=rng.choice([rng.randrange(420), 153 + rng.randrange(30)])
        )
        purchased_at = (
            maybe_corrupt(
                order_date,
                DST_GAP_TIMESTAMP,
                order_date + timedelta(microseconds=rng.randrange(3)),
            )
            or order_date
        )
        due_at = order_date + timedelta(days=rng.randrange(15, 25))
        delivered_at = due_at + timedelta(
            hours=rng.choice([0, 10, -24 * 45, 24 * 70, *range(-400, 100, 36)])
        )
        if rng.random() < 0.98:
            status = maybe_corrupt("delivered", "canceled", "unavailable", "Canceled")
            timestamps = (
                maybe_corrupt(purchased_at),
                noisy_timestamp_str(purchased_at),
                noisy_timestamp_str(due_at),
                maybe_corrupt(delivered_at),
                maybe_corrupt(due_at),
            )
            add_row(
                "market_orders",
                order_id,
                maybe_corrupt(f"k{order_id}", "nobody"),
                status,
                *timestamps,
            )
        add_row(
            "customers",
            f"k{order_id}",
            maybe_corrupt(skewed_key("u", n_orders)),
            maybe_corrupt(rng.randrange(22)),
            *random_city_state(),
        )

        seller_id = skewed_key("s", 30)
        for line_number in rng.sample(range(1, 9), rng.choice([0, *[1] * 9, 2, 2, 5])):
            foreign_keys = maybe_corrupt(skewed_key("p", 60)), maybe_corrupt(
                seller_id, "s3", "s4"
            )
            add_row(
                "order_items",
                order_id,
                line_number,
                *foreign_keys,
                noisy_timestamp_str(due_at),
                random_amount(),
                random_amount(),
            )
        for _ in range(rng.choice([0, 1, 1, 1, 2, 4])):
            payment_method = maybe_corrupt(rng.choice(["card", "Card", "slip"]))
            add_row(
                "order_payments",
                order_id,
                payment_method,
                maybe_corrupt(rng.randrange(5)),
                random_amount(),
            )
        for _ in range(rng.choice([0, *[1] * 7, 2, 3])):
            score = rng.choice(
                [1, 2]
                if rng.random() < (0.6 if seller_id == "s0" else 0.2)
                else [3, 4, 5]
            )
            message = maybe_corrupt(
                rng.choice(" ,.").join(rng.sample(PHRASES, rng.randint(1, 4))),
                "",
                " \t\u00a0\n",
                "NA",
            )
            answered_at = maybe_corrupt(
                due_at + timedelta(days=rng.randrange(9)),
                purchased_at,
                purchased_at - timedelta(days=3),
            )
            texts = rng.choice([None, "título"]), message
            add_row(
                "order_reviews",
                next(review_seqs),
                order_id,
                maybe_corrupt(score, 0, 7),
                *texts,
                noisy_timestamp_str(order_date),
                answered_at,
            )
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            add_row(
                "label_log",
                next(log_seqs),
                order_id,
                rng.choice([1, 1, 1, 12, *range(9)]),
            )

    for call_id in rng.sample(range(500), 90):
        requested_ids = [
            maybe_corrupt(order_id)
            for order_id in rng.choices([*order_ids[:60], "stray"], k=rng.randrange(5))
        ]
        results = [
            {
                "order_id": maybe_corrupt(order_id, "other", 5),
                "category_id": maybe_corrupt(rng.randrange(10), "03", 2.5, "x", -1),
            }
            for order_id in requested_ids + requested_ids[:1]
        ]
        response = json.dumps({"results": results})
        response = maybe_corrupt(
            response,
            response[:-4],
            f"```{response}```",
            json.dumps(results),
            f" {response}\n",
            f"{response} ok",
        )
        add_row(
            "classifier_calls",
            call_id,
            rng.randrange(50),
            rng.choice([1, 2]),
            requested_ids,
            response,
        )
    return tables
