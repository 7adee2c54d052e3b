"""Small edge-case exports with many nulls, ties, duplicates, skewed keys and malformed strings.

All names, numbers and corrupted strings are synthetic test data.
"""

import math
import random
import unicodedata
from datetime import date, datetime, timedelta

AMOUNTS = [
    *(
        "1,234",
        "₩1,234",
        "1234",
        "  1,234  ",
        "1,234.00",
        "KRW 1,234",
        "(1,234)",
        "(KRW 5)",
    ),
    *(
        "₩(5)",
        "-7.5",
        "2.5",
        "0",
        "(0)",
        "1,2,3",
        "12krw34",
        "$9",
        "usd 9",
        "€1.234,56",
        "£3",
    ),
    *(
        "$₩4",
        "1\xa0234",
        "　12",
        "1234,5",
        "(12,34)",
        "-1.000.000,9",
        "0.00005",
        "-0.00004",
    ),
    *(
        "9999999999999999.99994",
        "9999999999999999.99995",
        "1" * 45,
        "0" * 45 + "7",
        "1" * 17 + ",5",
    ),
    *(
        None,
        "",
        "  ",
        "N/A",
        "-",
        "TBD",
        "5.",
        ".5",
        "+5",
        "1e5",
        "1e999",
        "(-5)",
        "((5))",
        "(5",
    ),
    *(
        "１２３",
        "K RW5",
        "KR$W5",
        "NaN",
        "1d",
        "5\n",
        'see "note",\nline two\\',
        "a\r\nb\rc",
        '"',
    ),
]
QUANTITIES = [
    "1",
    "1",
    "2",
    "1,000",
    " 3 ",
    "5.",
    "-2",
    "1e1",
    "1d",
    "",
    None,
    "Infinity",
]
PRICES = [
    "1234.0004",
    "617",
    "617.0",
    "0.5",
    "1.2345",
    ".25",
    "2.5",
    "1,234.5",
    "NaN",
    "",
    None,
]
NAMES = [
    *(
        "(주)가람솔건설",
        "가람솔건설 주식회사",
        "㈜가람솔 건설",
        "가람솔건설산업",
        "가람솔종합건설",
    ),
    *(
        unicodedata.normalize("NFD", "가람솔건설"),
        "　누리벌기술\t",
        "누리벌기술산업",
        "누리별기술",
    ),
    *(
        "Garamsol E&C",
        "GARAMSOL E and C",
        "Ｇａｒａｍｓｏｌ Ｅ＆Ｃ",
        "Garamsol E&C Co., Ltd.",
    ),
    *(
        "Zinco Inc.",
        "Weiß Bau",
        "WEISS BAU LLC",
        "Société",
        "x",
        "abcdabcd",
        "bcdabcda",
    ),
    *(
        None,
        "",
        " ",
        "-",
        "サトリ",
        "(주)",
        "누리벌기술 " + "비고란 메모 " * 50,
        "ab" * 120,
        "ba" * 121,
    ),
    *(
        f"{stem}{trade}"
        for stem in ("도담빛", "미르내", "아라샘")
        for trade in ("전기", "전기공업", "철강")
    ),
]
NUMBERS = [
    "000-00-00001",
    "000-00-00002",
    " 000-00-00001",
    "0000000002",
    "000-00-00003",
]
BOOLEANS = ["True", "true", "TRUE", "True", "False", "false", " True", "", None, "yes"]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    pick = rng.choice

    def random_timestamp() -> datetime:
        # The first timestamp falls in the America/New_York daylight saving time gap.
        starts = (
            datetime(2024, 3, 10, 2, 30),
            datetime(2024, 12, 31),
            datetime(2025, 7, 1),
        )
        return pick(starts) + timedelta(
            days=pick([0, 0, 1, 30]), microseconds=pick([0, 0, 1])
        )

    def random_date() -> date | None:
        return pick(
            [
                None,
                date(2023, 5, 1),
                date(2024, 6, 1),
                date(2025, 1, 1),
                date(2030, 1, 1),
            ]
        )

    def skewed_key(max_key: int) -> int | None:
        return pick([1, 1, None, *(rng.randint(-2, max_key) for _ in range(3))])

    def shuffle_with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rng.sample(rows, len(rows)) + rng.sample(rows, len(rows) // 4)

    def random_measure() -> float | None:
        return pick(
            [
                None,
                None,
                math.nan,
                0.0,
                8.0,
                *(rng.randint(1, 900) / 10 for _ in range(2)),
            ]
        )

    def make_progress_report(index: int) -> tuple:
        site = pick(["A", "A", "A", "a", " A", "B", "never reports", "undated"])
        work_date = date(2024, 12, 1) + timedelta(
            days=pick([rng.randint(0, 45), rng.randint(0, 120)])
        )
        return (
            index,
            site,
            None if site == "undated" or index % 31 == 0 else work_date,
            random_measure(),
            None if site == "never reports" else random_measure(),
            random_timestamp(),
        )

    def random_business_no() -> str | None:
        return pick(NUMBERS) if rng.random() < 0.15 else pick([None, "", " \xa0"])

    paid_amounts = [
        50.0,
        50.0,
        100.0,
        2.675,
        1.005,
        -0.125,
        None,
        math.nan,
        math.inf,
        1e16,
    ]
    return {
        "cost_entries": [
            (
                index - 70,
                skewed_key(45),
                pick(QUANTITIES),
                pick(PRICES),
                amount,
                random_timestamp(),
            )
            for index, amount in enumerate(AMOUNTS * 4 + AMOUNTS[:7] * 40)
        ],
        "cost_corrections": shuffle_with_duplicates(
            [
                (index, rng.randint(-80, 60), pick(AMOUNTS), random_timestamp())
                for index in range(300)
            ]
        ),
        "daily_progress": [make_progress_report(index) for index in range(400)],
        "holidays": [
            (date(2024, 12, 25), "Winter"),
            (date(2024, 12, 25), None),
            (date(2025, 1, 5), ""),
        ],
        "labour_audits": [
            (index, random_measure(), pick(BOOLEANS)) for index in range(-5, 380)
        ],
        "vendor_registry": [
            (index * 3 - 20, pick(NAMES), random_business_no(), random_timestamp())
            for index in rng.sample(range(150), 150)
        ],
        "vendor_labels": [(index * 3 - 20, skewed_key(6)) for index in range(40, 160)],
        "vendor_aliases": shuffle_with_duplicates(
            [(pick(NAMES), pick([*NAMES, "aaa unregistered"])) for _ in range(20)]
        ),
        "review_decisions": shuffle_with_duplicates(
            [
                (
                    index,
                    *(rng.randint(-1, 35) * 3 - 20 for _ in "ab"),
                    pick(BOOLEANS),
                    random_timestamp(),
                )
                for index in range(70)
            ]
        ),
        "vendor_history": shuffle_with_duplicates(
            [
                (
                    index,
                    skewed_key(20),
                    pick(NAMES),
                    pick(["A", "a", "B ", "", None]),
                    random_date(),
                )
                for index in range(60)
            ]
            + [(60, 21, None, None, None)]
        ),
        "contracts": [
            (index, skewed_key(26), pick([None, 0, 100, 100, 2**62, -5]), random_date())
            for index in range(-1, 40)
        ]
        + [(40, 21, 1, date(2024, 1, 1))],
        "progress_payments": shuffle_with_duplicates(
            [
                (
                    index,
                    skewed_key(45),
                    pick([1, 2, None]),
                    pick(paid_amounts),
                    random_timestamp(),
                )
                for index in range(120)
            ]
        ),
        "cost_bookings": [
            (
                entry_id,
                pick(
                    [None, -20, -20, 9999, *(rng.randint(0, 12) * 3 - 20 for _ in "ab")]
                ),
            )
            for entry_id in rng.sample(range(-90, 420), 440)
        ],
        "cost_audits": [
            (entry_id, pick([None, 1234, 1234, -1234, 0, 2**62]), pick(BOOLEANS))
            for entry_id in range(-80, 200)
        ],
        "vendor_alias_log": shuffle_with_duplicates(
            [
                (index, pick(NAMES), pick(NAMES), random_timestamp())
                for index in range(8)
            ]
        ),
    }
