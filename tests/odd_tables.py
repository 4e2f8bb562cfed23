"""Small synthetic retail tables with edge-case rows for testing."""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

PRODUCTS = [2, 10, -1, 0, 2**63 - 1, -(2**63), 7, 70, 700, 33, 34, 35, 36, 37, 38, 39]
BUNDLES = [[2, 10, -1], [0, 2**63 - 1], [-(2**63), 7, 70, 700], [33, 34]]

# Synthetic dirty data: emoji vs. full-width symbol, two forms of one letter, invisible characters.
TAGS = [
    "a b",
    "c",
    "a",
    "b c",
    "\U0001f355",
    "\uff5e",
    "A",
    " a",
    "\u00e9",
    "\u00e9",
    "(x,",
    "3)",
]
EDGE_CASE_TAGS = ["\ufeffa", "a ", "a\x00b", "a\x00c", "\x85", "%s", " "]
INVALID_IDS = [
    "n/a",
    "3.0",
    "1e3",
    str(2**63),
    "7 ",
    "\ufeff7",
    "\u0667",
    "+",
    "-+7",
    "7\x0b",
    "7\x85",
]

BOUNDARY_TIMESTAMPS = [
    datetime(2024, 3, 1),
    datetime(2024, 2, 29, 23, 59, 59, 999_999),
    datetime(2024, 3, 3, 23, 59, 59, 999_999),
    datetime(2024, 3, 4),
    datetime(2024, 3, 10, 2, 30),
    datetime(1969, 12, 31, 23, 0),
    None,
]


def write_edge_case_tables(output_dir):
    """Write all report input tables to ``output_dir`` as Parquet files."""
    rng = random.Random(7)
    tables = {
        "id_lines": _generate_lines(rng, _random_id_line),
        "tag_lines": _generate_lines(rng, _random_tag_line),
        "baskets": [_basket(rng, index) for index in range(300)],
        "basket_changes": _add_duplicates(
            rng, [_generate_change_event(rng, index) for index in range(120)]
        ),
        "till_scans": _add_duplicates(rng, _generate_scans(rng)),
        "shoppers": [_generate_shopper(rng, index) for index in range(150)],
        **_build_catalogue_tables(),
        **_build_warehouse_tables(rng),
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), f"{output_dir}/{name}.parquet")


def _random_product_ids(rng):
    if rng.random() < 0.08:
        return rng.choice([None, [], [None]])
    items = [item for item in rng.choice(BUNDLES) if rng.random() < 0.85]
    items += rng.choices([*PRODUCTS, None], k=rng.randint(0, 2))
    return rng.sample(items, len(items))


def _random_timestamp(rng):
    if rng.random() < 0.25:
        return rng.choice(BOUNDARY_TIMESTAMPS)
    return datetime(2024, 2, 1) + timedelta(hours=12 * rng.randrange(90))


def _add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 10)


def _generate_lines(rng, make_line):
    file_names = ["big.txt"] * 5 + ["a/b=c%.txt", "_hidden", ""]
    rows = [
        {"line_id": n, "file_name": rng.choice(file_names), "line": make_line(rng)}
        for n in range(400)
    ]
    return [*rows, {"line_id": -1, "file_name": "blank.txt", "line": ""}]


def _random_id_line(rng):
    tokens = [str(item) for item in _random_product_ids(rng) or [] if item is not None]
    tokens += rng.choice(
        [[]] * 6 + [["007"], ["+7", "-0"], ["0" * 30 + "2"], rng.sample(INVALID_IDS, 2)]
    )
    prefix, delimiter, suffix = map(
        rng.choice, (["", " ", "\t"], [" ", "\t", "  "], ["", " "])
    )
    return prefix + delimiter.join(tokens) + suffix


def _random_tag_line(rng):
    tags = rng.choice([TAGS[:2], TAGS[2:4], TAGS[4:6], [], [], []])
    tags = tags + rng.choices(
        [*TAGS, *TAGS, *EDGE_CASE_TAGS, "", ""], k=rng.randint(0, 2)
    )
    return ",".join(tags) + rng.choice(["", "", ",", ",,"])


def _basket(rng, index):
    bought_at = _random_timestamp(rng)
    delay = timedelta(
        hours=rng.choice([0, 1, -3, 48, 48, 200]), microseconds=rng.choice([0, 0, 1])
    )
    return {
        "basket_id": index - 5,
        "shopper_id": rng.choice(
            [1, rng.randrange(60), rng.choice([None, rng.randrange(60)])]
        ),
        "outlet_id": rng.choice([1, 1, 1, 2, 3, 4, 99, None]),
        "bought_at": bought_at,
        "arrived_at": (bought_at or datetime(2024, 2, 1)) + delay,
        "product_ids": _random_product_ids(rng),
    }


def _generate_change_event(rng, change_id):
    return {
        "change_id": change_id,
        "basket_id": rng.choice([0, rng.randrange(280, 320), rng.randrange(280, 320)]),
        "kind": rng.choice(["put"] * 6 + ["delete"] * 3 + ["PUT", "hold", None]),
        "changed_at": rng.choice(BOUNDARY_TIMESTAMPS[:-1]),
        "arrived_at": datetime(2024, 4, 1) + timedelta(minutes=rng.randrange(1000)),
        "product_ids": _random_product_ids(rng),
    }


def _generate_scans(rng):
    entries = [
        (receipt_id, item)
        for receipt_id in range(250)
        for item in _random_product_ids(rng) or [None]
    ]
    return [
        {
            "scan_id": scan_id,
            "receipt_id": receipt_id,
            "outlet_id": rng.choice([1, 2]),
            "product_id": item,
            "quantity": pa.scalar(rng.choice([1, 2, 0, -1, None]), pa.int32()),
            "amount_cents": rng.choice([5, 120, 120, 9_000, 0, -300, None]),
            "scanned_at": _random_timestamp(rng),
            "sent_at": datetime(2024, 4, 1) + timedelta(minutes=rng.randrange(1000)),
        }
        for scan_id, (receipt_id, item) in enumerate(entries)
    ]


def _generate_shopper(rng, shopper_id):
    traits = rng.choice([TAGS[:4], TAGS[2:6], TAGS[4:8]]) + rng.choices(
        [*TAGS, "", None], k=2
    )
    lapsed = rng.random() < (0.8 if "c" in traits else 0.1)
    return {
        "shopper_id": shopper_id,
        "joined_on": rng.choice(
            [date(2021, 5, 5), date(2022, 12, 31), date(2023, 1, 1), None]
        ),
        "traits": rng.choice([traits] * 12 + [None, []]),
        "lapsed": rng.choice([lapsed] * 8 + [None]),
    }


def _build_catalogue_tables():
    # Covers a chain, a cycle with a child node, a self-referencing category, and a missing parent.
    parents = {
        1: None,
        2: 1,
        3: 2,
        4: 3,
        5: 4,
        10: 11,
        11: 12,
        12: 10,
        13: 10,
        20: 20,
        30: 99,
    }
    categories = [5, 13, None, 5, 99, 20, 30, 13, 2, 5, 11, 20, 30, 99]
    prices = [100, 700, 700, 1400, 100, 99, 250, 250, None, 1500, 100, -5, 300, 300]
    watched_sets = [
        None,
        [],
        [None],
        [2],
        [10, 2, 2],
        [2, 10, None],
        [7, 70],
        [12345],
        PRODUCTS,
    ]
    return {
        "categories": [
            {"category_id": child, "parent_id": parent, "category_name": "any"}
            for child, parent in parents.items()
        ],
        "products": [
            {
                "product_id": item,
                "product_name": "any",
                "category_id": category,
                "price_cents": price,
            }
            for item, category, price in zip(PRODUCTS, categories, prices)
        ],
        "outlets": [
            {"outlet_id": outlet_id, "outlet_name": "any", "area": area}
            for outlet_id, area in enumerate(["unused", "north", "North", "", None])
        ],
        "watched_sets": [
            {"set_id": n, "product_ids": items} for n, items in enumerate(watched_sets)
        ],
    }


def _build_warehouse_tables(rng):
    prices = [
        None,
        float("nan"),
        float("inf"),
        -0.0,
        0.0,
        5.0,
        5.0,
        5.0,
        7.5,
        9.0,
        11.0,
    ]
    return {
        "part": [
            {
                "p_partkey": key,
                "p_brand": brand,
                "p_size": rng.choice([2, 10, 11, None]),
            }
            for key, brand in enumerate([*TAGS[:6], "c", None])
        ],
        "lineitem": [
            {"l_orderkey": rng.choice([0, *[rng.randrange(90)] * 2]), "l_partkey": key}
            for key in rng.choices([*range(9), None], k=400)
        ],
        "customer": [
            {"c_custkey": n, "c_mktsegment": s} for n, s in enumerate(["A B", "", None])
        ],
        "orders": [
            {
                "o_orderkey": key,
                "o_custkey": rng.choice([0, 0, 1, 2, 9, None]),
                "o_orderstatus": rng.choice(["O", "F", None]),
                "o_totalprice": rng.choice(prices),
                "o_orderdate": _random_timestamp(rng),
                "o_orderpriority": rng.choice(["1-URGENT", "4-NOT SPECIFIED", None]),
            }
            for key in range(10, 210)
        ],
        "events": [
            {
                "event_id": rng.randrange(50),
                "ts": rng.choice(BOUNDARY_TIMESTAMPS),
                "user_id": rng.choice([*range(25), None]),
                "event_type": rng.choice([*TAGS[:6], None]),
            }
            for _ in range(400)
        ],
    }
