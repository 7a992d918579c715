"""Small test tables with ties, duplicates, boundary values and malformed text.

All data is synthetic, including the malformed JSON and CSV. Values are sampled from short lists to
force collisions, and the data is skewed: one series accounts for about a third of every table.
"""

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from ranktide.plans.common import MAIN_KEYWORD, MAIN_STORE
from tests.rows import CSV_HEADER, make_file_line_rows

DOMAINS = [
    MAIN_STORE,
    MAIN_STORE + ".test",
    "",
    "short",
    "#x,y",
    "sc-domain:",
    "😀😀:emoji.example",
]
COUNTRIES = ["pol", "pol", "fra", "POL", "", "pol\n"]
KEYWORDS = [
    *(
        MAIN_KEYWORD,
        "ZOLQUIB",
        "zölquib",
        "z😀lquib",
        "ZÖLQUİB",
        "",
        " ",
        " lead",
        "trail ",
    ),
    *(
        'say "hi"',
        '"',
        "a,b",
        "a|b",
        "back\\",
        '\\"',
        "tab\t",
        "100%_",
        "😀",
        "￮",
        "null",
    ),
    *("two\nlines", "cr\r\nlf", 'long, "very" ' * 400),
]
POSITIONS = "0.00 0.99 1.00 2.25 3.00 3.10 4.10 6.10 10.00 10.01 1500.55".split()
COUNTS = [-1, 0, 1, 1, 2, 3, 8, 16, 200, 3_000_000_000]
RUN_DATES = [date(2025, 1, 31), date(2025, 3, 31)] + [
    date(2025, 5, day) for day in (8, 12, 15, 22)
]
SNAPSHOT_DATES = [date(2025, 5, day) for day in (12, 15, 19, 22)]

# Offsets in seconds from a run's start at 23:58:00. Some cross midnight; the last is 96 hours.
DELAY_SECONDS = [0, 0, 0, 59, 60, 119, 120, 121, 180, 241, 345_600]

ERROR_MESSAGES = [
    "status 403: no",
    "status 500:\nx",
    "Status 500: x",
    "status 50: x",
    "",
    "é",
    "z",
]
RESPONSE_BODIES = [
    *(
        None,
        "",
        "null",
        "[]",
        "{}",
        "{} x",
        "{}{}",
        '"text"',
        "<html>",
        '{"rows":[{"clicks":1',
    ),
    *('{"rows":null}', '{"rows":[]}', '{"rows":{}}', '{"rows":[null]}', '{"rows":[1]}'),
    *(
        '{"Rows":[{"clicks":1}]}',
        "{'rows':[]}",
        '{"rows":[{"clicks":"1"}]}',
        '{"rows":""}',
    ),
    *('{"rows":[{"ctr":true}]}', '{"rows":[{"clicks":1},{"position":"n/a"}]}'),
]
VALID_RESPONSE_BODIES = [
    '{"rows":[{}]}',
    '{"rows":[{"clicks":null,"position":1.005,"ctr":0.00125,"impressions":7.9}],"unparsed":1}',
    '{"rows":[{"clicks":-2.7,"position":5.32499999999999999999,"ctr":1e-2}]}',
    ' {\n "rows": [{"keys":["x"],"position":12,"ctr":37.5,"impressions":4e2},{"position":1}]\n} ',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice
    series_keys = [
        (choice(DOMAINS), choice(KEYWORDS), choice(COUNTRIES)) for _ in range(40)
    ]
    series_keys += [(MAIN_STORE, keyword, "pol") for keyword in KEYWORDS]

    def sample_series_key() -> dict:
        key = (
            (MAIN_STORE, MAIN_KEYWORD, "pol")
            if rng.random() < 1 / 3
            else choice(series_keys)
        )
        return dict(zip(("domain", "keyword", "country"), key))

    def sample_timestamp(day: date) -> datetime:
        return datetime.combine(day, time(23, 58)) + timedelta(
            seconds=choice(DELAY_SECONDS)
        )

    def with_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(all_rows, len(all_rows))

    runs = [
        {
            "run_id": run_id,
            "run_date": day,
            "checked_at": datetime.combine(day, time(23, 58)),
        }
        for run_id, day in enumerate(RUN_DATES + RUN_DATES[-2:], start=1)
    ]

    def make_keyword_entry(keyword: str) -> dict | None:
        entry = {
            "keyword": keyword or None,
            "volume": choice([None, -5, 0, 10, 10, 75, 10**12]),
        }
        return None if rng.random() < 0.05 else entry

    def make_store_row(store_id: int) -> dict:
        domain, _, country = choice(series_keys)
        store_keywords = [
            keyword for d, keyword, c in series_keys if (d, c) == (domain, country)
        ]
        entries = [
            make_keyword_entry(keyword)
            for keyword in rng.choices(store_keywords, k=rng.randrange(8))
        ]
        return {
            "store_id": store_id,
            "domain": domain or None,
            "country": country or None,
            "keywords": entries or choice([None, []]),
        }

    def make_fact_row() -> dict:
        day = choice(RUN_DATES) - timedelta(choice([2, 3, 3, 4, 9, 10, 11]))
        return {
            **sample_series_key(),
            **choice([{}] * 9 + [{"keyword": None}, {"country": "zzz"}]),
            "date": day,
            "device": choice(["DESKTOP", "MOBILE", "desktop", None]),
            "impressions": choice(COUNTS),
            "clicks": choice(COUNTS[:-1]),
            "position": choice([None, *map(Decimal, POSITIONS)]),
            "loaded_at": sample_timestamp(day + timedelta(choice([2, 3, 10, 40]))),
        }

    def make_ranking_row() -> dict:
        day = choice(RUN_DATES[:-1])
        is_latest = day == RUN_DATES[-2] and rng.random() < 0.7
        return {
            **sample_series_key(),
            "volume": choice([None, -5, 0, 10]),
            "position": Decimal(choice(POSITIONS)),
            "clicks": choice(COUNTS[:-1]),
            "impressions": choice(COUNTS),
            "ctr": Decimal(
                choice(["0", "0.0005", "0.1251", "0.125101", "0.333333", "37.5"])
            ),
            "period_start": day - timedelta(choice([10] * 8 + [90, 1])),
            "period_end": day - timedelta(3),
            "checked_at": (
                datetime(2025, 5, 19, 23, 58, 0, 250)
                if is_latest
                else sample_timestamp(day)
            ),
            "run_date": day,
        }

    def make_lookup_row(lookup_id: int) -> dict:
        run = choice(runs[2:] + runs[-1:])
        return {
            "lookup_id": lookup_id,
            **run,
            **sample_series_key(),
            "volume": choice([-5, 0, 10]),
            "checked_at": sample_timestamp(run["run_date"]),
            "body": choice(choice([RESPONSE_BODIES, VALID_RESPONSE_BODIES])),
            "error": choice([None] * 6 + ["", "status 500: fault"]),
        }

    def make_error_row() -> dict:
        key = dict(zip(("domain", "keyword", "country"), choice(series_keys)))
        return {
            "run_id": rng.randint(0, len(runs)),
            **key,
            "error": choice(ERROR_MESSAGES),
        }

    def make_usage_row() -> dict:
        counts = [None, 0, 3, 15, 1200, 1_500_000]
        columns = ("api_calls", "successful_calls", "failed_calls")
        return {
            "date": date(2025, 5, rng.randint(10, 25)),
            **{c: choice(counts) for c in columns},
        }

    return {
        "store_configs": [
            make_store_row(store_id) for store_id in rng.sample(range(-5, 500), 40)
        ],
        "check_runs": runs,
        "search_facts": with_duplicates([make_fact_row() for _ in range(900)]),
        "fetch_errors": with_duplicates([make_error_row() for _ in range(80)]),
        "lookup_responses": with_duplicates(
            [make_lookup_row(lookup_id) for lookup_id in range(300)]
        ),
        "snapshot_lines": _generate_snapshot_lines(
            rng, sample_series_key, sample_timestamp
        ),
        "rankings": with_duplicates([make_ranking_row() for _ in range(600)]),
        "api_usage": with_duplicates([make_usage_row() for _ in range(20)]),
    }


def _generate_snapshot_lines(
    rng: Random, sample_series_key, sample_timestamp
) -> list[dict]:
    choice = rng.choice

    def format_csv_field(value: object) -> str:
        text = str(value).replace("\n", " ").replace("\r", " ")
        needs_quotes = "," in text or '"' in text or rng.random() < 0.03
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def make_csv_line(day: date, with_volume: bool) -> str:
        volume = [choice([-5, 0, 0, 10, "007", 10**18 - 1])] if with_volume else []
        metrics = list(
            map(choice, ([*POSITIONS, "-1.50"], COUNTS, COUNTS, ["0.00", "9999999.99"]))
        )
        times = [day - timedelta(10), day - timedelta(3), sample_timestamp(day)]
        text = ",".join(
            map(
                format_csv_field,
                [*sample_series_key().values(), *volume, *metrics, *times],
            )
        )
        corrupted_lines = [
            *(
                "",
                "\r",
                CSV_HEADER,
                CSV_HEADER + "\r",
                text + "\r",
                text + "\r\r",
                text + ",",
                text + " ",
            ),
            *(
                text[: rng.randrange(len(text))],
                text[:30] + text,
                '"' + text,
                "a" + text,
            ),
            *(
                text.replace(".", ",", 2),
                text.replace("-05-", "-13-", 1),
                text[:-2] + "60",
            ),
            *(
                text[:-8] + "24:00:00",
                text.replace(".00,", ".0,"),
                text.replace(",0,", ",,"),
            ),
        ]
        return choice(corrupted_lines) if rng.random() < 0.3 else text

    def make_snapshot_rows(
        path: str, day: date, with_volume: bool = True
    ) -> list[dict]:
        lines = [make_csv_line(day, with_volume) for _ in range(45)]
        header = CSV_HEADER if with_volume else CSV_HEADER.replace("volume,", "") + "\r"
        return make_file_line_rows(path, header, *lines, *lines[:3])

    rows = []
    for day in SNAPSHOT_DATES:
        rows += make_snapshot_rows(f"b/rankings_{day}.csv", day) + make_snapshot_rows(
            f"rankings_{day}.csv", day
        )
    rows += make_snapshot_rows(
        "a/rankings_2025-02-27.csv", date(2025, 2, 27), with_volume=False
    )
    for name in ("2025-02-30.csv", "2025-05-22.csv.bak", "2025-5-22.csv"):
        rows += make_snapshot_rows(
            f"a/rankings_{name}", SNAPSHOT_DATES[-1], with_volume="02-30" not in name
        )
    return rows
