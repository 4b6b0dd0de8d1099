"""Generators for a small test dataset with a high proportion of edge cases.

All data is synthetic, including the deliberately corrupted lines and documents.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from footfall.sources import schemas
from tests.support import (
    DAY_MS,
    T0,
    TABLES,
    format_action_time,
    millis_to_datetime,
    make_log_line,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_BAD_DATES = [
    None,
    "",
    "2019-11-31",
    "2019/12/20",
    "2019-12-2",
    " 2019-12-20",
    "2019-12-20\n",
    "2019-02-29",
    "２０１９-12-20",
    "2019-12-20 00:00:00",
    "0000-01-01",
]
_EDGE_CASE_DATES = [
    "2018-10-31",
    "2018-11-01",
    "2020-02-29",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
]
_BAD_TIMES = [
    None,
    "",
    "2019-12-20T10:00:00",
    "2019-12-20 24:00:00",
    "2019-12-20 23:59:60",
    "2019-12-20 1:00:00",
    "2019-12-20 10:00:00.5",
    "2019-12-20 10:00:00\n",
    "2019-11-31 10:00:00",
]
# The first falls in a Los Angeles daylight saving gap; the others are before the Unix epoch.
_EDGE_CASE_TIMES = ["2019-03-10 02:30:00", "1969-12-31 23:59:59", "1582-10-10 12:00:00"]
_USER_IDS = [1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 99, -5, 2**63 - 1, None]
_KEYWORDS = [
    "lamp",
    "LAMP",
    " Lamp ",
    "Émile",
    "émile",
    "İ",
    "灯",
    "\tlamp",
    " ",
    "",
    "x" * 5000,
]
_ID_TOKENS = [
    "1",
    "2",
    "3",
    "7",
    "7",
    "10",
    "11",
    "12",
    "07",
    " 7",
    "",
    "x",
    "-1",
    "0",
    "𝟕",
    "￦",
]
_AREAS = [
    "North",
    "North",
    "北区",
    "",
    'q"uote',
    "back\\slash",
    "a:b",
    "tab\tbed",
    "😀",
    "￦",
]
_AD_USER_IDS = [
    "1",
    "1",
    "2",
    "3",
    "7",
    "07",
    "",
    "anon_x",
    "anon",
    "ANON",
    "-5",
    "listed",
]
_AD_IDS = ["1", "2", "10", "x_1", 'say"', "1\r", "😀", "￦", "a:b"]
_MALFORMED_LINES = [
    None,
    "",
    "   ",
    "1 a b c",
    "1 a b c    ",
    " 1 a b c d",
    "x a b c d",
    "-1 a b c d",
    "١ a b c d",
    "12345678901234 a b c d",
    "1\ta\tb\tc\td",
    "1\n a b c d",
    "1.5 a b c d",
    "    x",
]
_CONDITION_PARAMS = [
    "{}",
    '{startDate:"2019-12-21", endDate:"2019-12-24", startAge:"20", endAge:"50"}',
    '{startAge:"9", endAge:"100", professionals:"nurse,ship\'s cook,", gender:"F"}',
    '{"endAge": 20, "startDate": null, "StartAge": "old"}',
    '{startAge:"999"}',
    '{startAge:"050", endAge:"20"}',
    '{startAge:"0", city:"1,2,03", keywords:",", categoryIds:"-1,7"}',
    '{keywords:"lamp,灯", categoryIds:"2", endDate:"x\' OR \'1\'=\'1"}',
    '{startAge:"1000"}',
    '{endAge:" 5"}',
    '{startAge:"-1"}',
    '{startDate:"2019-12-21"',
    "{} {}",
    "{}, {}",
    "{}]",
    "[{}]",
    "null",
    "7",
    "",
    None,
]


def write_table(
    folder: Path, table: schemas.Table, records: list, files: int = 1
) -> None:
    """Write tuples or dicts as a folder of Parquet files."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    rows = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in records
    ]
    table_dir = folder / f"{table.name}.parquet"
    table_dir.mkdir(parents=True)
    for part in range(files):
        pq.write_table(
            pa.Table.from_pylist(rows[part::files], schema),
            table_dir / f"{part}.parquet",
        )


def write_empty_tables(folder: Path) -> None:
    for table in TABLES:
        write_table(folder, table, [])


def write_edge_case_tables(folder: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    write_table(folder, schemas.ACTIONS, _generate_actions(rng), files=3)
    write_table(folder, schemas.AD_LOG, _generate_messages(rng), files=3)
    write_table(folder, schemas.USERS, _generate_users(rng))
    write_table(folder, schemas.PRODUCTS, _generate_products(rng))
    write_table(folder, schemas.CITIES, _generate_cities())
    write_table(
        folder, schemas.BANNED_USERS, [("listed",), ("07",), ("burst-0",), ("absent",)]
    )
    write_table(folder, schemas.BLACKLIST_EDITS, _generate_edits(rng))
    write_table(folder, schemas.STORE_SNAPSHOT, _generate_store_entries(rng))
    write_table(folder, schemas.REPORT_CONDITIONS, list(enumerate(_CONDITION_PARAMS)))
    write_table(folder, schemas.PARTNER_AD_LOG, _generate_messages(rng))
    user_ids = [*_AD_USER_IDS, "burst-1", None]
    verdicts = ["robot", "human", "unsure", "", None]
    reviews = [
        (review_id, rng.choice(user_ids), rng.choice(verdicts))
        for review_id in range(30)
    ]
    write_table(folder, schemas.CLICKER_REVIEWS, reviews)


def _generate_id_list(rng: random.Random) -> str:
    return ",".join(rng.choices(_ID_TOKENS, k=rng.randint(1, 5)))


def _generate_actions(rng: random.Random) -> list[dict]:
    session_ids = [
        None,
        "",
        "s_1",
        "S_1",
        *["kiosk"] * 20,
        *(f"s{n}" for n in range(60)),
    ]
    actions = []
    for _ in range(1500):
        session_id = rng.choice(session_ids)
        day = session_ids.index(session_id) % 11
        offset_seconds = day * 86_400 + rng.choice(
            [0, 1, 2, 299, 300, 301, 600, 3599, 3600, 7300, 86_400]
        )
        action = {
            "action_date": format_action_time(offset_seconds)[:10],
            "action_time": format_action_time(offset_seconds),
            "session_id": session_id,
            "user_id": rng.choice(_USER_IDS),
            "page_id": rng.choice([1, 1, 2, 2, 3, 4, 5, 7, 9, None]),
            "city_id": rng.choice([1, 1, 2, 3, 4, 5, 6, 7, 99, None]),
            "click_category_id": rng.choice([-1, None]),
            "click_product_id": rng.choice([-1, None]),
        }
        action_types = rng.choices(
            ["click", "search", "order", "pay"], [4, 2, 2, 1], k=rng.randint(0, 2)
        )
        for action_type in action_types:
            if action_type == "click":
                action["click_category_id"] = rng.choice(
                    [*range(14), 7, 7, -2, -1, None]
                )
                action["click_product_id"] = rng.choice(
                    [*range(14), 1, 1, -2, -1, None]
                )
            elif action_type == "search":
                action["search_keyword"] = rng.choice(_KEYWORDS)
            else:
                for item_type in ("category", "product"):
                    action[f"{action_type}_{item_type}_ids"] = rng.choice(
                        [_generate_id_list(rng)] * 6 + ["", ",", None]
                    )
        if rng.random() < 0.1:
            action["action_date"] = rng.choice(_BAD_DATES + _EDGE_CASE_DATES)
        if rng.random() < 0.05:
            action["action_time"] = rng.choice(_BAD_TIMES + _EDGE_CASE_TIMES)
        actions += [action] * rng.choice([1, 1, 1, 1, 2, 3])
    for order_size in (20, 40, 40, 150):
        product_ids = ",".join(map(str, rng.sample(range(200), order_size)))
        actions += [{"order_product_ids": product_ids}] * rng.randint(1, 2)
    return [*actions, {}, {}]


def _generate_messages(rng: random.Random) -> list[tuple]:
    messages = []
    for _ in range(900):
        event_ms = (
            T0
            + rng.randrange(10) * DAY_MS
            + rng.choice([-1, 0, 1, 1000, 300_000, 57_600_000])
        )
        delay_ms = rng.choice(
            [0, 0, 700, 4999, 5000, -90_000, 7_200_000, 7_200_001, 2 * DAY_MS]
        )
        line = make_log_line(
            rng.choice(_AD_USER_IDS),
            rng.choice(_AD_IDS),
            event_ms,
            *rng.choices(_AREAS, k=2),
        )
        messages += [
            (event_ms + delay_ms, line + rng.choice(["", "", "  ", " extra"]))
        ] * rng.choice([1, 1, 2])
    for burst in range(14):
        event_ms = T0 + rng.randrange(1, 10) * DAY_MS - rng.choice([0, 0, 0, 20_000])
        user_id = (
            rng.choice([f"burst-{burst}"] * 3 + _AD_USER_IDS[:5])
            if burst
            else "burst-0"
        )
        ad_ids = rng.choice([["1"], ["1"], ["2"], ["1", "2"]])
        for _ in range(rng.choice([19, 20, 99, 100, 101, 130, 230])):
            event_ms += rng.choices([0, 300, 900, 60_000, 60_001], [30, 90, 60, 2, 1])[
                0
            ]
            messages.append(
                (
                    event_ms + rng.choice([0, 50, 6000]),
                    make_log_line(user_id, rng.choice(ad_ids), event_ms),
                )
            )
    edge_case_lines = [
        make_log_line(at=0),
        make_log_line(at="0000000000042"),
        make_log_line(at=10**13 - 1),
        "5    x",
        "5 N A u  x",
    ]
    messages += [
        (T0 + rng.randrange(10 * DAY_MS), line)
        for line in _MALFORMED_LINES * 2 + edge_case_lines
    ]
    rng.shuffle(messages)
    return [
        (index - 5, millis_to_datetime(arrival_ms), line)
        for index, (arrival_ms, line) in enumerate(messages)
    ]


def _generate_users(rng: random.Random) -> list[tuple]:
    user_ages = [
        (1, 30),
        (1, 30),
        (1, 70),
        (2, 19),
        (3, 20),
        (4, 50),
        (5, 51),
        (6, None),
        (7, -3),
    ]
    user_ages += [(8, 5000), (9, 35), (9, 45), (-5, 25), (2**63 - 1, 40), (77, 33)]
    professions = ["nurse", "Nurse ", "ship's cook", "", None]
    return [
        (
            user_id,
            "login",
            None,
            age,
            rng.choice(professions),
            rng.choice(["F", "F", "M", "f", None]),
        )
        for user_id, age in user_ages
    ]


def _generate_products(rng: random.Random) -> list[tuple]:
    names = ["lamp", "lamp", 'a, "b"', "灯", "", None]
    product_ids = [*range(2, 13), 2, 2, 7, 0, -1]
    return [
        (product_id, rng.choice(names), rng.choice(["house", None]))
        for product_id in product_ids
    ]


def _generate_cities() -> list[tuple]:
    names = ["A", "A", "B:1", "其他", "New Town", "A", ""]
    areas = ["North"] * 4 + ["南", "南", ""]
    return list(zip(range(1, 8), names, areas, strict=True))


def _generate_edits(rng: random.Random) -> list[tuple]:
    user_ids = [*_AD_USER_IDS, *(f"burst-{burst}" for burst in range(14)), None]
    edits = []
    for edit_id in rng.sample(range(1000), 400):
        edited_at_ms = (
            T0
            + rng.randrange(-1, 14) * DAY_MS
            + rng.choice([0, 0, 1, 5000, 30_000, 70_000])
        )
        edit_kind = rng.choice(["add", "remove", "remove", "remove", "ADD", None])
        edits.append(
            (edit_id, millis_to_datetime(edited_at_ms), rng.choice(user_ids), edit_kind)
        )
    return edits


def _generate_store_entries(rng: random.Random) -> list[tuple]:
    values = [
        "1",
        "007",
        "98",
        "99",
        "250",
        "9" * 15,
        "9" * 16,
        "",
        "-1",
        "1.0",
        " 1",
        "1\n",
    ]
    days = ["2019-12-20", "2019-12-21", "2019-12-22", "2019-11-31", "2019-12-2", ""]
    fields = ["1_1", "2_2", "3_10", "anon_x_1", "_1", "7_", "71", "listed_1"]
    keys = [(f"user_click_ad:{day}", field) for day in days for field in fields]
    field_suffixes = ["North:North:1", "::1", "a:b:North:1", "North:1"]
    keys += [
        ("day_area_city_ad_count", f"{day}:{suffix}")
        for day in days
        for suffix in field_suffixes
    ]
    keys += [("USER_CLICK_AD:2019-12-20", "1_1"), ("other", "1_1")]
    return [(key, field, rng.choice(values)) for key, field in keys]
