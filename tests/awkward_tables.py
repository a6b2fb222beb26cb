"""Small input tables covering edge cases. All content, including the corrupted text, is synthetic test data.

The tables contain missing and infinite values, ties, constant and empty groups, duplicate keys and rows,
and skewed keys that account for a third of a table. Each table is written as several files.
"""

import random
from datetime import date, datetime, timedelta

from factorloom.roles import FACTORS, TARGETS
from tests.helpers import INF, NAN, add_file

INSTRUMENTS = ["A", "a", "B ", "B", "甲", *(f"S{number:02d}" for number in range(20))]
DATES = [
    date(2001, 12, 31),
    date(2002, 1, 1),
    date(2010, 10, 29),
    date(2015, 1, 1),
    date(2017, 9, 30),
    date(2017, 12, 31),
    date(2018, 1, 1),
    date(2019, 2, 28),
    date(2019, 12, 31),
    date(2020, 1, 1),
    date(2020, 1, 31),
    date(2020, 2, 29),
    date(2020, 12, 31),
    date(2021, 12, 31),
    date(2022, 1, 1),
]
DATE_TEXTS = [
    *(
        "2020-01-31",
        "2020/1/31",
        "20200131",
        " 2020-2-29 ",
        "2020-1-1 23:59:59",
        "20230131 00:00:00",
    ),
    *(
        "2021-02-29",
        "2020-01-31 24:00:00",
        "2020-01-31 10:00:60",
        "2020-01/31",
        "2020-01",
        "2020-01-31T10:00:00",
    ),
    *(
        "２０２０-01-31",
        "2020-01-31\n",
        "\t2020-01-31",
        "0000-01-01",
        "2021-03-14 02:30:00",
        "NaT",
        "nat",
        " ",
        None,
    ),
]
MONTH_TEXTS = [
    *(
        "2021-04",
        "2021-4",
        "2021-04-15",
        " 2000-03 ",
        "2100-01",
        "1000-1",
        "2021-12-",
        "2021-1-x\ny",
    ),
    *(
        "2021-13",
        "2021-0",
        "2021-004",
        "202104",
        "0999-01",
        "2021-04\n",
        "2021-04 x",
        "",
        None,
    ),
]
VALUE_TEXTS = [
    *("1.5", " -2 ", "+.5", "5.", "1E-3", "7e+2", "-0", "1e-999", "3", "4.25"),
    *(
        "1e999",
        ".",
        "1e",
        "1.5d",
        "0x1p3",
        "NaN",
        "inf",
        "3.1%",
        "1,024.00",
        "１２",
        "1\n",
        "--",
        "",
        None,
    ),
]
WORDS = [
    "Profit",
    "profit",
    "loss",
    "rose",
    "fell",
    "flat",
    "3.5%",
    "café",
    "CAFÉ",
    "公司亏损",
    "Ⅳ",
    "it's",
    "a_b",
]


def write_edge_case_tables(folder, seed=1):
    rng = random.Random(seed)
    builders = {
        "factor_panel": _make_panel,
        "panel_feed": _make_feed,
        "price_quotes": _make_quotes,
        "model_specs": _make_model_specs,
        "forecasts": _make_forecasts,
        "horizon_forecasts": _make_horizon_forecasts,
        "strategy_returns": _returns,
        "news_sentences": _make_news,
        "class_predictions": _make_predictions,
        "run_log_lines": _make_log_lines,
        "loan_applications": _make_loans,
        "purchases": _make_purchases,
    }
    for name, build in builders.items():
        rows = build(rng)
        rng.shuffle(rows)
        for part in range(3):
            add_file(folder, name, rows[part::3])


def _skewed_choice(rng, values):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _random_number(rng, scale=1.0, digits=2, broken=0.12):
    return (
        rng.choice([None, NAN, INF, -INF])
        if rng.random() < broken
        else round(rng.gauss(0, scale), digits)
    )


def _moment(rng):
    return datetime.combine(rng.choice(DATES), datetime.min.time()) + rng.choice(
        [
            timedelta(0),
            timedelta(seconds=-1),
            timedelta(hours=9),
            timedelta(days=-180),
            timedelta(days=-40),
        ]
    )


def _add_duplicates(rng, rows):
    return [*rows, *rng.sample(rows, len(rows) // 10), *[rows[0]] * (len(rows) // 3)]


def _make_panel(rng):
    rows = []
    for row_id in range(420):
        row = {
            name: _random_number(rng, 3, digits=position % 3)
            for position, name in enumerate(FACTORS)
        }
        row |= {name: _random_number(rng, 0.1) for name in TARGETS}
        trade_date = _skewed_choice(rng, [DATES[4], *DATES])
        row |= {
            "row_id": row_id,
            "trade_date": trade_date,
            "instrument": rng.choice(INSTRUMENTS),
            "industry": _skewed_choice(
                rng, ["银行", " 银行", "食品", "unknown", "", None]
            ),
            "pb_ratio": rng.choice([0.1, 0.1, 0.1, None]),
            "pe_ratio": rng.choice([None, NAN, INF]),
            "ps_ratio": 1000 + rng.randrange(100) / 1000,
            "roe": 2.5 if row_id == 0 else None,
            "swing_index": _random_number(rng) if trade_date.year >= 2018 else None,
            "cash_recovery": rng.choice([0.0, -0.0, 0.0, 0.0, _random_number(rng)]),
            "market_value": rng.choice(
                [
                    0.0,
                    -1.0,
                    None,
                    INF,
                    7.0,
                    7.0,
                    *(rng.uniform(1, 99) for _ in range(9)),
                ]
            ),
        }
        rows.append(row)
    duplicates = [row | {"row_id": 1000 + row["row_id"]} for row in rows[:15]]
    singleton = rows[1] | {
        "row_id": 2000,
        "trade_date": date(2016, 6, 15),
        "instrument": "LONE",
    }
    near_duplicates = [
        singleton
        | {
            "row_id": 2001,
            "trade_date": DATES[0],
            "instrument": "TWIN",
            "volume": NAN,
            "turnover": 0.0,
        },
        singleton
        | {
            "row_id": 2002,
            "trade_date": DATES[0],
            "instrument": "TWIN",
            "volume": None,
            "turnover": -0.0,
        },
    ]
    return [*rows, *duplicates, singleton, *near_duplicates]


def _make_feed(rng):
    rows = [
        {
            "feed_id": feed_id,
            "sent_at": datetime(2023, 1, rng.randint(1, 3)),
            "date_text": rng.choice(DATE_TEXTS + DATE_TEXTS[:6] * 4),
            "month_text": rng.choice(MONTH_TEXTS),
            "instrument": _skewed_choice(
                rng, [*INSTRUMENTS[:6], " A ", "NEW", " ", None]
            ),
            "factor": _skewed_choice(
                rng,
                ["roe", " ROE", "volume", "market_value", "ret_1m", "股息", "", None],
            ),
            "value_text": rng.choice(VALUE_TEXTS + VALUE_TEXTS[:10] * 3),
            "remark": rng.choice([None, "line one\nline two"]),
        }
        for feed_id in range(500)
    ]
    return _add_duplicates(rng, rows)


def _make_quotes(rng):
    rows = [
        {
            "quote_id": quote_id,
            "instrument": _skewed_choice(rng, INSTRUMENTS[:8]),
            "quote_date": date(2019, 11, 1) + timedelta(days=15 * rng.randrange(30)),
            "close_price": rng.choice(
                [None, NAN, INF, 0.0, -3.0, *(rng.uniform(1, 50) for _ in range(8))]
            ),
            "sent_at": _moment(rng),
        }
        for quote_id in range(300)
    ]
    for row in rows[::3]:
        year_boundary_date = date(2019, 12, 12) + timedelta(days=row["quote_id"] % 41)
        rows.append(
            row | {"quote_id": row["quote_id"] + 1000, "quote_date": year_boundary_date}
        )
    return _add_duplicates(rng, rows)


def _make_model_specs(rng):
    return [
        {
            "model_id": model_id,
            "model_name": f"model {model_id}",
            "test_start_year": rng.choice([2020, 2020, 2020, 2021, 1990, 2040]),
            "train_year_span": rng.choice([None, 0, -2, 3, 16, 30]),
            "valid_year_span": rng.choice([None, 0, -1, 2, 2, 3]),
            "test_year_span": rng.choice([None, 0, -1, 1, 2]),
        }
        for model_id in range(2, 30)
    ]


def _make_forecasts(rng):
    rows = []
    for forecast_id in range(1200):
        model_id = _skewed_choice(rng, list(range(1, 11)))
        y_true = _random_number(rng, 0.1, 4, broken=0.1 if model_id == 2 else 0)
        y_pred = _random_number(rng, 0.1, 1, broken=0.1 if model_id == 3 else 0)
        rows.append(
            {
                "forecast_id": forecast_id,
                "model_id": model_id,
                "trade_date": (
                    None
                    if model_id == 4 and rng.random() < 0.2
                    else _skewed_choice(rng, DATES[6:])
                ),
                "instrument": rng.choice([*INSTRUMENTS, "UNLISTED"]),
                "y_true": 0.1 if model_id == 5 else y_true,
                "y_pred": {6: 0.1, 7: 1000 + rng.random(), 8: None, 9: y_true}.get(
                    model_id, y_pred
                ),
                "weight": (
                    0.0
                    if model_id == 10
                    else rng.choice([None, NAN, 0.0, -rng.random(), rng.random(), 1.0])
                ),
                "recorded_at": _moment(rng),
            }
        )
    singleton = rows[0] | {"forecast_id": 5000, "model_id": 11}
    null_date_row = rows[0] | {"forecast_id": 5001, "model_id": 12, "trade_date": None}
    return [*_add_duplicates(rng, rows), singleton, null_date_row]


def _make_horizon_forecasts(rng):
    return [
        {
            "vector_id": vector_id,
            "model_id": _skewed_choice(rng, [1, 2, 3]),
            "trade_date": rng.choice(DATES),
            "instrument": _skewed_choice(rng, [*INSTRUMENTS, "UNLISTED"]),
            "preds": rng.choice(
                [
                    None,
                    *(
                        [_random_number(rng) for _ in range(n)]
                        for n in (0, 2, 4, 4, 4, 6)
                    ),
                ]
            ),
        }
        for vector_id in range(200)
    ]


def _returns(rng):
    rows = []
    for entry_id in range(300):
        strategy_id = _skewed_choice(rng, list(range(9)))
        overrides = {
            1: 0.01,
            2: 0.0,
            3: NAN,
            4: rng.choice([-1.0, 0.2, 0.3]),
            5: rng.choice([-1.5, 0.1]),
            6: 0.1,
        }
        rows.append(
            {
                "entry_id": entry_id,
                "strategy_id": strategy_id,
                "period_end": DATES[0] if strategy_id == 6 else rng.choice(DATES),
                "ret": overrides.get(strategy_id, _random_number(rng, 0.1, 4)),
                "posted_at": _moment(rng),
            }
        )
    return _add_duplicates(rng, rows)


def _make_news(rng):
    def make_sentence():
        words = rng.choices(WORDS, k=rng.choice([1, 3, 6, 6, 9]))
        return rng.choice([" ", "\t", "\n", "\u00a0"]).join(words)

    return [
        {
            "sentence_id": sentence_id,
            "instrument": _skewed_choice(rng, [*INSTRUMENTS[:6], None]),
            "published_at": None if rng.random() < 0.1 else _moment(rng),
            "sentence": rng.choice(
                [
                    None,
                    "",
                    "***",
                    f"new{sentence_id}",
                    "loss " * 3000,
                    *[make_sentence()] * 12,
                ]
            ),
            "label": rng.choice([0, 1, 1, 2, 7, None]),
        }
        for sentence_id in range(200)
    ]


def _make_predictions(rng):
    rows = [
        {
            "run_id": run_id,
            "sentence_id": sentence_id,
            "split": rng.choice(
                ["Training", "training", "Test", "TEST", "Test ", None]
            ),
            "label": rng.choice([0, 1, 1, 2, None]),
            "prediction": 1 if run_id == 2 else rng.choice([-1, 0, 1, 2, None]),
        }
        for sentence_id in range(200)
        for run_id in [_skewed_choice(rng, [1, 2, 3, 4])]
    ]
    return _add_duplicates(rng, rows)


def _make_log_lines(rng):
    def make_line():
        day = rng.choice(["2021-03-01"] * 5 + ["2021-03-14"] * 5 + ["2021-02-30"])
        time = rng.choice(
            ["02:30:00,100"] * 4
            + ["09:00:00,000", "23:59:59,999"] * 4
            + ["24:00:00,000"]
        )
        level = rng.choice(["INFO"] * 8 + ["DEBUG", "info"])
        split = rng.choice(["Training", "Test"] * 6 + ["Valid"])
        f1 = rng.choice(
            [
                "0.5",
                "0.50",
                "0.75",
                f"{rng.random():.8f}",
                f"{rng.random():.8f}",
                "nan",
                "1",
            ]
        )
        text = f"[{day} {time}][{level}] ## {split} - acc: {rng.random():.8f}, f1: {f1}"
        return rng.choice(
            [text] * 12
            + [text + " \r", text + "\r ", text + "\n", " " + text, text[:40], ""]
        )

    files = ["shared.log", "a.log", "B.log", "日志.log"]
    return _add_duplicates(
        rng,
        [
            {
                "log_file": _skewed_choice(rng, files),
                "line_no": n,
                "line_text": make_line(),
            }
            for n in range(400)
        ],
    )


def _make_loans(rng):
    return [
        {
            "loan_id": loan_id,
            "user_id": _skewed_choice(rng, list(range(40))),
            "applied_on": applied_on,
            "amount": _random_number(rng, 1000, 0),
            "annual_income": _random_number(rng) if applied_on.year >= 2020 else None,
            "debt_ratio": rng.choice([0.3, NAN]),
            "utilization": _random_number(rng),
            "late_payments": rng.choice([0, 0, 0, 0, 1, 5, None]),
            "age": rng.choice([0, None, *range(20, 30)]),
            "bureau_score": rng.choice([None, *range(600, 612)]),
            "home_status": rng.choice(["rent", "RENT ", "own", "", "missing", None]),
            "purpose": rng.choice(
                ["car", "装修", "it's \\ ${odd} __THIS__", "other", None]
            ),
            "defaulted": (
                0 if applied_on.year == 2015 else rng.choice([0, 0, 0, 1, 2, None])
            ),
        }
        for loan_id in range(400)
        for applied_on in [rng.choice(DATES)]
    ]


def _make_purchases(rng):
    rows = [
        {
            "purchase_id": purchase_id,
            "user_id": _skewed_choice(rng, [*range(30), 99, None]),
            "purchased_at": _moment(rng),
            "amount_cents": rng.choice(
                [None, 0, -500, 100, 100, 250, rng.randrange(1, 10**6)]
            ),
        }
        for purchase_id in range(300)
    ]
    return _add_duplicates(rng, rows)
