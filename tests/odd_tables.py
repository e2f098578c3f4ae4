"""Small input tables in which nearly every row is an edge case. All data is synthetic."""

import math
import random
import unicodedata
from datetime import datetime, timedelta

from shoplens.sources.schemas import PRODUCT_FIELDS
from tests.support import make_product_row, make_response_row

BIG_ID = 2**62 + 1
NULL_AND_NON_FINITE = [None, math.nan, math.inf, -math.inf]
ROOT_CATEGORIES = ["Sách", "sách", "A.b `c`, {d} 'e'", "Unknown", "😀 toys", "Ｚ wide"]
TITLES = [
    None,
    "",
    "   ",
    "null",
    "12.0",
    "HOT hot photo SALE",
    "Chính Hãng\u00a0cao\u3000cấp combo",
    unicodedata.normalize("NFD", "chính hãng giảm"),
    ' "quoted", back\\slash\\',
    "two\r\nlines\nand\ra tab\t",
    "(note) left ( open\n) shut....",
    "#first " + "word " * 60,
    "word " * 101,
]
ORIGINS = [
    None,
    "",
    " ; / ",
    "Việt Nam",
    unicodedata.normalize("NFD", " VIỆT\u00a0 NAM (kho)"),
    "nhật/việt nam, nhật | mars;mars",
    "guinea-bissau...",
    "nơi khác",
]
RATES = [
    None,
    "",
    "--",
    "1,5%",
    "nan",
    "1e999",
    "0%",
    "0%",
    " 7 %",
    "3",
    "\u00a01.5%",
    "-2e1%",
    "%4%",
]
# Values of every JSON type, used to inject type mismatches.
JSON_VALUES = [
    None,
    True,
    False,
    0,
    1,
    2.5,
    "",
    " ",
    "12",
    [],
    [1, None],
    {},
    {"name": "x", "id": "7"},
]
EMPTY_BODIES = [None, "", "{}", " { } ", "[]", "null"]
BAD_BODIES = [
    *EMPTY_BODIES,
    "<html>",
    '{"data": [',
    '{"a": 1} x',
    '{"a": 1},{"b": 2}',
    "{'a': 1}",
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    return {
        "raw_products": [
            _random_product(rng, row_id)
            for row_id in rng.sample(range(-500, 5000), 260)
        ],
        "csv_records": _random_csv_records(rng),
        "saved_predictions": _random_predictions(rng),
        "root_categories": [
            {"root_id": root_id, "root_name": name}
            for root_id, name in enumerate(["", *ROOT_CATEGORIES])
        ],
        "category_groups": [
            {
                "root_name": unicodedata.normalize("NFD", "SÁCH"),
                "category_group": "Reading",
            },
            {"root_name": "sách", "category_group": "Paper"},
            {"root_name": "😀 TOYS", "category_group": "Play"},
            {"root_name": "unused", "category_group": "Play"},
        ],
        "origin_aliases": [
            {"spelling": "việt nam", "country": "Vietnam"},
            {"spelling": "nhật", "country": "Japan"},
            {"spelling": "guinea-bissau", "country": "Guinea-Bissau"},
            {"spelling": "nơi khác", "country": "Other"},
        ],
        **_random_response_logs(rng),
    }


def _random_product(rng: random.Random, row_id: int) -> dict:
    def random_measure(*finite_values: float) -> float | None:
        return rng.choice(NULL_AND_NON_FINITE if rng.random() < 0.2 else finite_values)

    flags = {
        name: rng.choice([None, 0, 1])
        for name in PRODUCT_FIELDS
        if name.startswith("is_")
    }
    return make_product_row(
        row_id,
        product_id=rng.choice([None, BIG_ID, BIG_ID + 1, rng.randrange(60)]),
        product_name=rng.choice(TITLES),
        product_url=rng.choice(["", "u", "U", f"u{row_id}"]),
        category_id=rng.randrange(3),
        category_root_name=rng.choices(ROOT_CATEGORIES, [9, 5, 5, 1, 5, 1])[0],
        price=random_measure(
            0.0, 9.9e9, rng.lognormvariate(10, 2), rng.lognormvariate(10, 2)
        ),
        original_price=random_measure(rng.lognormvariate(10, 2)),
        discount_rate=random_measure(-10.0, 0.0, 0.0, 33.0),
        quantity_sold=random_measure(-1.0, 0.0, 3.0, rng.randrange(900)),
        rating_average=random_measure(0.0, 4.3, 5.0),
        review_count=random_measure(-2.0, -1.0, 0.0, 14.0),
        image_count=rng.choice([None, 0, 1, 2, 5, 9, 59]),
        video_count=rng.choice([None, *[0] * 8, 3]),
        brand_name=rng.choice([None, "", "b"]),
        origin=rng.choice(ORIGINS),
        store_id=rng.choice([None, 0, 1, 1, 1, rng.randrange(99)]),
        store_name=rng.choice([None, None, "", f"s{row_id}"]),
        store_review_count=random_measure(5.0, 5.0, rng.randrange(20)),
        total_follower=random_measure(-3.0, 10.0, 100_000.0, rng.randrange(2000)),
        cancel_by_seller_rate=rng.choice(RATES),
        cancel_by_seller_rate_status=rng.choice([None, "", "good", "poor"]),
        return_rate=rng.choice([None, "3", "0.5", "x"]),
        crawled_at=datetime(2024, 3, 25)
        + timedelta(days=rng.randrange(-9, 9), microseconds=rng.choice([-1, 0])),
        **flags,
    )


def _random_csv_records(rng: random.Random) -> list[dict]:
    numbers = ["", '""', "12", "12.0", "12.5", " 42 ", "1e3", "-.5"]
    numbers += ["1e999", "1.2k", "45000d", "nan", "0x10", '"1,5"', "7%"]
    texts = [
        "",
        '""',
        '" a, b "',
        '"say ""hi"""',
        '"line\nfeed"',
        '"back\\"',
        'in"side',
        '"5 %"',
        "8",
    ]

    def make_record(num_fields: int = len(PRODUCT_FIELDS)) -> str:
        data_types = [*PRODUCT_FIELDS.values(), "string"][:num_fields]
        return ",".join(
            rng.choice(texts if data_type == "string" else numbers)
            for data_type in data_types
        )

    header = ",".join(f'"{name}"' for name in PRODUCT_FIELDS)
    malformed = [
        None,
        "",
        make_record(28),
        make_record(30),
        make_record(28) + ',"cut off',
        make_record(28) + ',"a"b',
    ]
    records = [
        header,
        *malformed,
        f"{BIG_ID}" + "," * 28,
        *(make_record() for _ in range(60)),
    ]
    return [
        {"record_id": record_id, "file_name": "a.csv", "record_text": text}
        for record_id, text in enumerate(records)
    ]


def _random_predictions(rng: random.Random) -> list[dict]:
    def make_row(
        segment: str, model: str, actual: float | None, predicted: float | None
    ) -> dict:
        values = {
            "quantity_sold_ground_truth": actual,
            "quantity_sold_predicted": predicted,
        }
        return {
            "sample_id": rng.randrange(9),
            "segment": segment,
            "model": model,
            **values,
        }

    rows = []
    for segment in ("all", "low", "high", "other"):
        rows += [make_row(segment, "constant", 0.1, 0.1)] * 3 + [
            make_row(segment, "unusable", 1.0, invalid)
            for invalid in NULL_AND_NON_FINITE
        ]
        rows += [
            make_row(segment, model, rng.uniform(0, 5), rng.uniform(-1, 5))
            for model in ("m", "M") * 15
        ]
    return rows


def _random_response_logs(rng: random.Random) -> dict[str, list[dict]]:
    def maybe_corrupt(value):
        return value if rng.random() < 0.8 else rng.choice(JSON_VALUES)

    def fuzz_fields(**fields) -> dict:
        return {
            key: maybe_corrupt(value)
            for key, value in fields.items()
            if rng.random() < 0.95
        }

    def make_log(count: int, make_body, **request_params: list) -> list[dict]:
        rows = [
            make_response_row(
                response_id,
                rng.choice(BAD_BODIES) if rng.random() < 0.2 else make_body(),
                minute=rng.choice([0, 60, 60, 60.02, 1500, 4000]),
                status=rng.choice([None, 404, *[200] * 8]),
                **{name: rng.choice(values) for name, values in request_params.items()},
            )
            for response_id in range(count)
        ]
        return rng.sample(rows + rows[::5], len(rows) + len(rows[::5]))

    def make_category_body() -> dict:
        entries = [
            maybe_corrupt(
                fuzz_fields(
                    id=rng.randrange(12), name="n", url_key="k", children=[{"id": 99}]
                )
            )
            for _ in range(4)
        ]
        return fuzz_fields(data=entries)

    def make_listing_body() -> dict:
        paths = ["p", "p?spid=", "p?spid=1&x=2", "p?spid=2", "p?xspid=1&spid=2"]
        entries = [
            maybe_corrupt(
                fuzz_fields(
                    id=rng.randrange(12),
                    name=rng.choice(TITLES),
                    url_path=rng.choice(paths),
                )
            )
            for _ in range(9)
        ]
        return fuzz_fields(
            data=entries, paging=fuzz_fields(last_page=rng.choice([1, 2, 9, 9]))
        )

    def make_detail_body() -> dict:
        attributes = [
            maybe_corrupt(fuzz_fields(code=code, value=code + " value"))
            for code in ("size", "origin", "origin")
        ]
        return fuzz_fields(
            price=1999.5,
            original_price=2500,
            discount_rate=-3,
            all_time_quantity_sold=rng.randrange(50),
            rating_average=4.7,
            review_count=1e3,
            return_policy={},
            tracking_info=fuzz_fields(
                amplitude=fuzz_fields(is_freeship_xtra=True, is_authentic=0)
            ),
            images=[{}, None],
            brand=fuzz_fields(name="b"),
            specifications=[
                maybe_corrupt(fuzz_fields(attributes=attributes[:1])),
                maybe_corrupt(fuzz_fields(attributes=attributes)),
            ],
            current_seller=fuzz_fields(id=rng.randrange(2)),
            video_url=" ",
            MY_VIDEO_URLS=["a", "b"],
            variants=[{"video_url": "nested", "price": 1}],
        )

    def make_shop_body() -> dict:
        seller = fuzz_fields(
            name="s", review_count=3, total_follower=rng.random(), is_official=1
        )
        return fuzz_fields(data=fuzz_fields(seller=seller))

    def make_performance_body() -> dict:
        return fuzz_fields(
            cancel_by_seller_rate_l4w=" 1 %",
            cancel_by_seller_rate_l4w_status="good",
            return_rate_l4w="",
        )

    product_ids = list(range(11))
    return {
        "category_responses": make_log(25, make_category_body, root_id=list(range(9))),
        "listing_pages": make_log(
            110, make_listing_body, category_id=list(range(13)), page=[0, 1, 1, 2, 3, 4]
        ),
        "product_details": make_log(
            90, make_detail_body, product_id=product_ids, spid=[None, "", "1", "2"]
        ),
        "shop_responses": make_log(
            120,
            make_shop_body,
            store_id=[0, 1, 2],
            product_id=product_ids,
            spid=["1", "2"],
        ),
        "shop_performance": make_log(14, make_performance_body, store_id=[0, 1, 5]),
    }
