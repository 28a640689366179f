"""Edge-case input tables for the tests. All data, including malformed text, is synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import append_parquet_file, consecutive_dates, make_sales_report
from tillcast.sources import inputs

LARGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)

RAW_CSV_LINES = [
    '7,3,2015-08-12,5687,702,1,1,"0","0"',
    '7,3,2015-08-12,5687,702,1,1,"0","0"',
    '"7","3","2015-08-12","1","2","1","0","a","1"',
    "1,1,2014-01-06,777,7,1,0,b,0",
    "1,,2014-01-07,,,,,,",
    '1,3,2012-11-14,-208,0658,1,0,"fair, ""big"" one",""',
    f'{SMALLEST_ID},1,2016-02-29,{LARGEST_ID},2147483647,1,0," ä ",0',
    f"{LARGEST_ID + 1},1,2015-08-12,1,1,1,0,0,0",
    "7,1,2015-08-12,1,2147483648,1,0,0,0",
    "7,1,2015-02-29,1,1,1,0,0,0",
    "7,1,2015-8-12,1,1,1,0,0,0",
    "7,1,2015-08-12\n,1,1,1,0,0,0",
    ",1,2015-08-12,pending,1,1,0,0,0",
    " 7,1,2015-08-12,1,1,1,0,0,0",
    "+7,1,2015-08-12,1,1,1,0,0,0",
    "7,1,2015-08-12,1.0,1,1,0,0,0",
    "7,1,2015-08-12,１,1,1,0,0,0",
    "7,1,2015-08-12,1,1,1,0,0,0\r",
    '7,1,2015-08-12,"6836,50",1,1,0,0,0',
    '7,1,2015-08-12,1,1,1,0,a"b,0',
    '7,1,2015-08-12,1,1,1,0,"a"b,0',
    '7,1,2015-08-12,1,1,1,0,"a,0',
    "7,1,2015-08-12,1,1,1,0,0",
    "7,1,2015-08-12,1,1,1,0,0,0,",
    '7,1,2015-08-11,1,1,1,0,"' + 'long, ""note"" ' * 20_000 + '",0',
    ",,,,,,,,",
    " ",
    "",
    None,
]


def write_edge_case_tables(data_dir: Path) -> None:
    """Write every input table to `data_dir`."""
    rng = random.Random(7)
    history = _make_sales_history(rng)
    append_parquet_file(data_dir, inputs.DAILY_SALES, history[::2])
    append_parquet_file(data_dir, inputs.DAILY_SALES, history[1::2])
    for table, rows in [
        (inputs.STORE_PROFILES, _make_store_profiles()),
        (inputs.SCORING_DAYS, _make_future_days(rng)),
        (inputs.SALES_FILE_LINES, _make_deliveries()),
        (inputs.FORECAST_REQUESTS, _make_requests()),
        (inputs.LIVE_REQUESTS, _make_requests()),
        (inputs.WHAT_IF_SCENARIOS, _make_scenarios()),
        (inputs.COUNTRY_SALES, _make_country_sales(rng)),
        (inputs.COUNTRY_HOLIDAYS, _make_country_holidays()),
        (inputs.EXPERIMENT_LOGS, _make_logs()),
    ]:
        column_names = [column.split()[0] for column in table.schema.split(", ")]
        append_parquet_file(
            data_dir, table, [dict(zip(column_names, row)) for row in rows]
        )


def _make_sales_history(rng: random.Random) -> list[dict]:
    """Build sales with long gaps, ties, nulls, extremes and a third of rows on one store-day."""
    days = consecutive_dates("2013-12-10", 45) + consecutive_dates("2014-04-10", 40)
    reports = []
    for i in range(600):
        day = date(2014, 1, 6) if i % 3 == 0 else rng.choice(days)
        day_start = datetime.combine(day, datetime.min.time())
        reports.append(
            make_sales_report(
                rng.randrange(SMALLEST_ID, LARGEST_ID),
                day,
                store_id=1 if i % 3 == 0 else rng.choice([1, 2, 3, 4, 99, LARGEST_ID]),
                day_of_week=rng.choice([day.isoweekday()] * 5 + [0, None]),
                sales_amount=rng.choice(
                    [rng.randrange(900, 1100)] * 6 + [0, -5, 9000, None]
                ),
                customers=rng.choice([90, 100, 110, None, 2**31 - 1]),
                is_open=rng.choice([1, 1, 1, 1, 0, 2, None]),
                promo=rng.choice([0, 0, 1, 1, 2, None]),
                state_holiday=rng.choice(
                    ["0", "0", "a", "b", "c", "A", " a", "", None]
                ),
                school_holiday=rng.choice([0, 0, None]),
                received_at=day_start + timedelta(rng.choice([1, 1, 1, 3, 8, 40])),
            )
        )
    always_closed = make_sales_report(
        0, "2014-01-02", store_id=5, is_open=0, sales_amount=0, customers=None
    )
    single_day = make_sales_report(
        1, "2014-05-19", store_id=SMALLEST_ID, customers=None
    )
    return [*reports, always_closed, single_day]


def _make_store_profiles() -> list[tuple]:
    return [
        (1, "a", "c", 840.0, 6, 2010),
        (2, "a", "", 120.5, None, 2012),
        (3, None, "\U0001f6d2", math.nan, 3, 2014),
        (4, "nan", "ａ", None, 2**31 - 1, -(2**31)),
        (5, "closed", "a", 10.0, 1, 1900),
        (6, "planned", "z", 10.0, 1, 2020),
        (LARGEST_ID, "A ", None, 0.1, 12, None),
        (SMALLEST_ID, "å", "c", 75000.0, 5, 2014),
    ]


def _make_future_days(rng: random.Random) -> list[tuple]:
    return [
        (
            rng.randrange(SMALLEST_ID, LARGEST_ID),
            rng.choice([1, 3, 5, 6, 99, 100, LARGEST_ID]),
            None,
            rng.choice([date(2015, 8, 15), date(2016, 3, 20), date(2017, 4, 16)]),
            rng.choice([1, 0, 2, None]),
            rng.choice([0, 1, 3, None]),
            rng.choice(["0", "b", "B", None]),
            rng.choice([1, None]),
        )
        for _ in range(60)
    ]


def _make_deliveries() -> list[tuple]:
    """Build files with the same lines before, at and after the skewed store-day's last arrival."""
    arrival_times = [datetime(2014, 1, 1), datetime(2014, 2, 15), datetime(2014, 2, 15)]
    rows = [
        (file_id, "north.csv", line_no, text, arrival_time)
        for file_id, arrival_time in enumerate(arrival_times)
        for line_no, text in enumerate([RAW_CSV_LINES[0], *RAW_CSV_LINES], start=1)
    ]
    restated = [f"2,1,{day},5,5,1,1,c," for day in consecutive_dates("2014-01-01", 20)]
    late = [
        (8, "late.csv", i, text, datetime(2016, 1, 1))
        for i, text in enumerate(restated, 1)
    ]
    return [
        *rows,
        *late,
        (9, "header_only.csv", 1, "store_id,day_of_week", arrival_times[0]),
    ]


def _make_requests() -> list[tuple]:
    bodies = [
        '{"Store": 1, "Date": "2015-09-01"}',
        '{"Store": "-7", "Date": "1500-01-01", "Promo": 999999999999999999, "StateHoliday": "\\n"}',
        '{"Store": 1, "Date": "2015-02-30"}',
        '{"Store": 1, "Date": "2015-09-01", "Promo": null}',
        '{"Store": 1, "Da',
        "[]",
        "",
        None,
    ]
    rows = [
        (LARGEST_ID - i, datetime(2014, 5, 1), body) for i, body in enumerate(bodies)
    ]
    return rows * 2


def _make_scenarios() -> list[tuple]:
    labels = [
        "None",
        "Public Holiday",
        "Easter",
        "Christmas",
        "easter",
        " Easter",
        "",
        None,
    ]
    return [
        (i, 100, date(2015, 9, 17), True, False, label)
        for i, label in enumerate(labels)
    ]


def _make_country_sales(rng: random.Random) -> list[tuple]:
    dates = [
        "2015-01-01",
        "2015-04-05",
        "2018-04-01",
        "2016-06-01",
        "1583-04-10",
        "9999-12-31",
    ]
    invalid_dates = [
        "2015-02-29",
        "2015-1-1",
        "0000-01-01",
        " 2015-01-01",
        "31/12/2015",
        "",
        None,
    ]
    rows = [
        (
            entry_id,
            rng.choice(dates * 3 + invalid_dates),
            rng.choice(["Norvik", "Norvik", "norvik", "Sé", "Sé", "", None]),
            rng.choice(["mall", "mall", None]),
            rng.choice(["mug", "", None]),
            rng.choice([0, 0, 3, -3, 2**62, None]),
        )
        for entry_id in range(300)
    ]
    return rows + rows[:40]


def _make_country_holidays() -> list[tuple]:
    return [
        ("2015-01-01", "Norvik", "New Year"),
        ("2015-01-01", "Norvik", "New Year"),
        ("2015-01-01", "Norvik", "Founding Day"),
        ("2015-04-05", "Norvik", None),
        ("2018-04-01", "Sé", "New Year"),
        ("2015-01-01", None, "No Country"),
        ("unknown", "Norvik", "No Date"),
        (None, None, "Nothing"),
        ("2017-07-07", "Norvik", "No Sales"),
    ]


def _make_logs() -> list[tuple]:
    def make_run(name, rmspe, **params):
        return {
            "timestamp": "t",
            "name": name,
            "params": params,
            "metrics": {"RMSPE": rmspe},
        }

    runs = [
        make_run(
            "nightly", 12, feature_count=26, data_size=2**63, model_type="trees \n"
        ),
        make_run("nightly", 12.0, feature_count=26.0, data_size="5", model_type=7),
        make_run("Nightly", 1e-3),
        make_run("nightly", "11"),
        make_run("", 3),
        make_run(None, 1),
        {"name": "nightly", "params": [1], "metrics": None},
        {},
    ]
    valid = json.dumps(runs, indent=4)
    texts = [
        valid,
        valid,
        valid[:-9],
        json.dumps(runs[0]),
        json.dumps([*runs, 1]),
        "[]",
        "",
        None,
    ]
    return [(LARGEST_ID - i, f"logs/{i}.json", text) for i, text in enumerate(texts)]
