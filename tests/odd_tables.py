"""Small input tables of edge-case rows. All content, including the malformed JSON, is synthetic test data."""

import json

import numpy as np

from panelrank.sources.tables import BAR_VALUES, FEED_FEATURES
from tests.helpers import INF, NAN, day, instant

TICKERS = [
    "AAA",
    "aaa",
    "AAA ",
    "B.B",
    '#C,"',
    "ÉTÉ",
    "FLAT",
    "HALT",
    "NOADJ",
    "LATE",
    "GONE",
    "ONE",
]
DATES = [day(n) for n in range(150) if n % 7 < 5 and not 58 < n < 92]


def make_edge_case_tables():
    """Return rows for every input table except the lexicon and the saved rankers."""
    rng = np.random.default_rng(7)
    features = _feature_rows(rng)
    return {
        "price_bars": _price_bars(rng),
        "quote_batches": _quote_batches(),
        "ticker_lists": [
            {"ticker": ticker, "list_name": name}
            for name, members in (
                ("training", TICKERS + ["AAA", "UNQUOTED"]),
                ("serving", TICKERS[1:] + ["FLAT"]),
            )
            for ticker in members
        ],
        "company_info": _company_info(),
        "news_responses": _news_responses(),
        "feature_rows": features,
        "score_log": [
            {"score": row["momentum_rsi"] and row["momentum_rsi"] // 0.5 * 0.5} | row
            for row in features
        ],
        "stored_recommendations": _stored_recommendations(),
        "recommendation_docs": _documents(),
    }


def _maybe_corrupt(rng, value, probability):
    return (
        [None, NAN, INF, -INF, 0.0, -0.0][rng.integers(6)]
        if rng.random() < probability
        else float(value)
    )


def _price_bars(rng):
    dates_by_ticker = {"LATE": DATES[65:], "GONE": DATES[:70], "ONE": DATES[9:10]}
    rows = []
    for ticker in TICKERS:
        price = float(rng.choice([0.5, 40, 9000]))
        for i, date in enumerate(dates_by_ticker.get(ticker, DATES)):
            is_flat = ticker == "FLAT" or (ticker == "HALT" and 20 < i < 55)
            price = (
                price
                if is_flat
                else round(price * float(np.exp(rng.normal(0, 0.03))), 2)
            )
            high, low = (
                (price, price)
                if is_flat
                else price * (1 + rng.normal([0.02, -0.02], 0.02))
            )
            values = [
                price,
                high,
                low,
                price,
                price * 0.9,
                0 if is_flat else rng.integers(8, 14) * 10_000,
                0,
                0,
            ]
            for copy_index in range(
                rng.choice([0, 1, 2], p=[0.02, 0.88, 0.1]) + 20 * (ticker == "AAA")
            ):
                bar = {
                    name: _maybe_corrupt(rng, v + copy_index, 0 if is_flat else 0.02)
                    for name, v in zip(BAR_VALUES, values, strict=True)
                }
                bar |= {"adj_close": None} if ticker == "NOADJ" else {}
                rows.append(
                    bar
                    | {"bar_id": len(rows) - 50, "ticker": ticker, "trade_date": date}
                )
    return [
        rows[i] | {"fetched_at": instant(n)}
        for n, i in enumerate(rng.permutation(len(rows)))
    ]


def _quote_batches():
    prices = {name: [10.0, 11.0, NAN, 13.0, 14.0] for name in BAR_VALUES}
    base_batch = {
        "batch_id": 2,
        "trade_date": day(200),
        "tickers": ["NEW", None, "AAA", "AAA", "NEW"],
    } | prices
    return [
        base_batch,
        base_batch,
        base_batch
        | {
            "batch_id": 1,
            "close_price": [None, 1.0, 2.0, 3.0],
            "volume": None,
            "dividends": [INF],
        },
        base_batch | {"batch_id": 3, "trade_date": DATES[3]},
        base_batch | {"batch_id": 4, "tickers": []},
    ]


def _company_info():
    numeric_fields = (
        '"marketCap": 5000000000, "trailingPE": 12.5, "trailingEps": -0.000001'
    )
    snapshots = [
        json.dumps(
            {
                "longName": ' A, "quoted"\\ name\r\nwith breaks ',
                "sector": "",
                "industry": "N/A",
                "marketCap": 0,
            }
        ),
        '{"longName": null, "shortName": "Zürich 株式", "sector": 7, '
        + numeric_fields
        + "}",
        '{"longName": 12, "shortName": ["x"], "marketCap": "Infinity", "trailingPE": true, "trailingEps": "3"}',
        '{"LongName": "wrong case", "other": {"longName": "nested"}, "marketCap": 1e999, "trailingPE": {"a": 1}}',
        '{"longName": "cut off", "marketCap": 12',
        '{"longName": "followed by junk"} junk',
        '[{"longName": "in a list"}]',
        "{'longName': 'single quotes'}",
        "{}",
        None,
        '  {"longName": "", ' + numeric_fields + "}\n",
    ]
    rows = [
        {"ticker": ticker, "info_json": snapshot}
        for ticker, snapshot in zip(TICKERS, snapshots, strict=False)
    ]
    return [*rows, rows[0], {"ticker": "UNLISTED", "info_json": "{}"}]


def _news_responses():
    def make_article(title, description="", published_at="2024-05-01T23:30:00-08:00"):
        return {"title": title, "description": description, "publishedAt": published_at}

    articles = [
        make_article("Not VERY, very succès!", "débâcle isn't slightly débâcle"),
        make_article("never a b c succès", None),
        make_article("no no no succès succès2 'succès'", "😀 <b>succès</b>"),
        make_article(None, 5),
        make_article("succès", published_at="2024-04-02"),
        make_article("succès", published_at="2024-04-01"),
        *(
            make_article("bad date", published_at=raw_date)
            for raw_date in (
                "2024-05-03",
                "2024-5-1",
                "2024-04-31T",
                "2024-05-01 10:00",
                20240501,
            )
        ),
        "not an object",
        None,
        {},
        *(make_article(f"filler {i % 15} succès") for i in range(25)),
    ]
    bodies = [
        json.dumps({"status": "ok", "articles": articles}),
        json.dumps({"articles": articles[::-1]}),
        json.dumps({"articles": articles})[:-2],
        '{"articles": "none"}',
        '{"articles": []}',
        '{"status": "error"}',
        "<html>busy</html>",
        "",
        None,
    ]
    return [
        {
            "response_id": 100 * ticker_index + i,
            "ticker": ticker,
            "as_of_date": day(122 + i),
            "response_json": body,
            "fetched_at": instant(i),
        }
        for ticker_index, ticker in enumerate(["AAA", "aaa"])
        for i, body in enumerate(bodies)
        for _ in range(2 - ticker_index)
    ]


def _feature_rows(rng):
    rows = []
    for i, date in enumerate(DATES):
        for ticker in TICKERS[: {5: 1, 40: 4, 76: 3, 80: 1}.get(i, 10)]:
            row = {
                name: _maybe_corrupt(rng, round(rng.normal(), 2), 0.1)
                for name in (*FEED_FEATURES, "return_7d")
            }
            row |= {
                "pe_ratio": None,
                "beta": 1.25,
                "sentiment": 0.1,
                "volume": row["volume"] and 1e12 + row["volume"] * 1e6,
            }
            row |= {
                "return_7d": (
                    None
                    if i == len(DATES) - 1
                    else row["return_7d"] and row["return_7d"] / 16
                )
            }
            is_late = rng.random() < 0.1
            rows += [
                row
                | {
                    "ticker": ticker,
                    "trade_date": date,
                    "landed_at": instant(24 * i + 60 * is_late),
                }
            ] * (1 + is_late)
    return rows


def _stored_recommendations():
    picks = [
        ("AAA", 2, 5),
        ("NOADJ", 2, None),
        ("UNQUOTED", 2, 5),
        ("B.B", 5, 0),
        ("aaa", 7, -1),
        ("GONE", 127, 7),
        ("AAA", 127, 1),
    ]
    return [
        {
            "recommendation_id": 50 - i,
            "ticker": ticker,
            "recommendation_date": day(day_offset),
            "model_score": 0.5,
            "rank_position": 1 + i % 2,
            "holding_period_days": holding_days,
        }
        for i, (ticker, day_offset, holding_days) in enumerate(picks)
    ]


def _documents():
    def make_entry(score, pe_ratio=None, market_cap=None):
        return {
            "id": "AAA",
            "score": score,
            "extra_data": {"P/E Ratio": pe_ratio, "Market Cap": market_cap},
        }

    entries = [
        make_entry(0.12345, 1.005, 999_999_000),
        make_entry(0, NAN, 2.4e15),
        make_entry(-3, "12", 0.000001),
        make_entry(1e20, -2.675, -1_500),
        make_entry(2, 0, 0),
        make_entry(2, True, 100_000),
        {"id": "", "score": 1, "extra_data": "none", "note": 1},
    ]
    payloads = [
        entries,
        [],
        [make_entry(1), {"score": 1}],
        [make_entry("1")],
        [make_entry(NAN)],
        [make_entry(1), None],
        [make_entry(1) | {"id": 5}],
        make_entry(1),
    ]
    texts = [
        json.dumps({"top_k_recommendations": payload}, indent=2) for payload in payloads
    ]
    texts += [
        texts[0][:-1],
        texts[0] + "}",
        texts[0].replace("top_k", "TOP_K"),
        "",
        None,
    ]
    return [
        {"document_id": i, "published_at": instant(i), "document_json": text}
        for i, text in enumerate(texts)
    ]
