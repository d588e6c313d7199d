"""Small edge-case tables. All data, including the corrupted text, is synthetic.

Timestamps fall on a coarse grid, so ties and ages of exactly one hour are common. Each feed is
skewed, with a third of its rows sharing one key and timestamp.
"""

from __future__ import annotations

import math
import random
from datetime import datetime

from tests.support import INF, NAN, at

_CURRENCY_VALUES = {
    "AVO": 1.0,
    "BEX": 1.3,
    "CIR": 0.4,
    "DUV": 7.0,
    "ELQ": 2.0,
    "XEB": 5.0,
    "YUN": 3.0,
}
_PAIRS = [
    "AVOBEX",
    "BEXAVO",
    "BEXCIR",
    "CIRAVO",
    "DUVBEX",
    "CIRDUV",
    "ELQDUV",
    "XEBYUN",
]
_EDGE_CASE_PAIRS = [
    None,
    "",
    " AVOBEX ",
    "avobex",
    "AVOAVO",
    "AVOBEX\n",
    'A;"B",\\',
    "#x\r\ny",
    "\\N",
]
_SECURITIES = ["sec_1", "sec_10", "sec_2", 'é;"x"', "", "\U0001f4c8", "Ｓ"]
_EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, 0.0, -3.5]
_EDGE_CASE_TIMES = [
    None,
    datetime(1969, 12, 31, 23, 30),
    datetime(1969, 12, 31, 23),
    datetime(1970, 1, 1),
    datetime(2021, 3, 14, 2),
    datetime(2021, 3, 14, 2, 30),
]

_RULES = [
    ("AVOBEX", True, 100.0),
    ("BEXAVO", True, 0.0),
    ("BEXCIR", True, 10.0),
    ("BEXCIR", True, 10.0),
    ("CIRAVO", True, 1.0),
    ("CIRAVO", True, None),
    ("CIRAVO", False, None),
    ("DUVBEX", None, 10.0),
    ("CIRDUV", True, NAN),
    ("ELQDUV", True, INF),
    ("NEVTRA", True, 10.0),
    ("", True, 2.5),
    (" AVOBEX ", True, -1e-7),
    ('A;"B",\\', False, 1.0),
    (None, True, 10.0),
    (None, None, None),
]

_RULE_FILES = [
    (
        "a.csv",
        at(-20),
        "ccy_pair,convert_price,conversion_factor\nAVOBEX,True,10\nAVOBEX,True,1\n",
    ),
    (
        "b.csv",
        at(0),
        '\ufeffnote,"conversion_factor",ccy_pair,convert_price\r\n"a, ""b""",-2.5,AVOBEX,tRuE\r\n'
        '\r\n,1e3,BEXCIR,true\r\nx,5\r\n,"",CIRAVO,true,surplus\r\n,7, AVOBEX ,true\r\n \r\n,,,',
    ),
    ("a2.csv", at(0), "ccy_pair,convert_price,conversion_factor\nAVOBEX,false,\n"),
    ("c.csv", at(5), "ccy_pair,convert_price,factor\nAVOBEX,true,3\n"),
    ("d.csv", at(6), ""),
    (
        "e.csv",
        at(7),
        'conversion_factor,convert_price,ccy_pair\n0,TRUE,"BEXCIR"\n1.,true,X\n,no,Y',
    ),
    ("f.csv", at(8), "\nccy_pair,convert_price,conversion_factor\nAVOBEX,true,3"),
]

_TEXT_TIMES = [
    None,
    "",
    "   ",
    "\t",
    "2021-11-05",
    " 2021-1-5 07:38:09 ",
    "2021-11-05T07:38:09.123456999",
    "2021-11-05 07:38:09.1234567890",
    "2021-11-05 07:38:09.",
    "2021-11-05 07:38:09.5\n",
    "2021-03-14 02:30:00",
    "1969-12-31 23:59:59.9999999",
    "1500-02-28",
    "2020-02-29",
    "2021-02-29",
    "2021-13-01",
    "2021-11-00",
    "0000-01-01",
    "2021-11-05 24:00:00",
    "2021-11-05 23:59:60",
    "2021-11-05 7:38:09",
    "2021-11-05 07:38",
    "2021-11-05 07:38:09Z",
    "２０２１-11-05",
    "05/11/2021",
    "now",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def maybe_replace(value, edge_cases, probability=0.03):
        return rng.choice(edge_cases) if rng.random() < probability else value

    def random_timestamp() -> datetime | None:
        jitter = rng.choice([0, 0, 0, 0, 1, -1])
        return maybe_replace(
            at(minutes=10 * rng.randrange(-200, 200), microseconds=jitter),
            _EDGE_CASE_TIMES,
        )

    def make_quote(time, pair: str) -> tuple:
        rate = _CURRENCY_VALUES[pair[:3]] / _CURRENCY_VALUES[pair[3:]]
        return (
            time,
            pair,
            rate if pair == "CIRAVO" else round(rate * rng.gauss(1, 0.004), 5),
        )

    def maybe_corrupt(row: tuple) -> tuple:
        return (
            row[0],
            maybe_replace(row[1], _EDGE_CASE_PAIRS, 0.1),
            maybe_replace(row[2], _EDGE_CASE_NUMBERS, 0.1),
        )

    quotes = [
        maybe_corrupt(make_quote(random_timestamp(), rng.choice(_PAIRS)))
        for _ in range(700)
    ]
    quotes += [
        make_quote(at(hour), pair) for hour in range(-30, 12) for pair in _PAIRS[:4]
    ]
    quotes += [
        (at(1), "AVOBEX", rng.choice([0.77, 0.77, 0.771, None])) for _ in range(430)
    ]

    snapshots, mid_prices = [], {}
    for index, security in enumerate([*_SECURITIES, None]):
        mid, is_clean = 10.0 * (index + 1), index < 2
        for hour in range(-230, 90) if index < 3 else range(-60, 40):
            if not (index == 1 and -25 <= hour < 5):
                mid = round(
                    mid * math.exp(rng.gauss(0, 0.01) * rng.choice([1, 1, 1, 5])), 3
                )
            mid_prices[security, at(hour)] = mid
            prices = [round(mid - 0.01 * (index + 1), 3), mid, mid + 0.02]
            if is_clean:
                snapshots.append((at(hour), security, *prices))
            elif rng.random() > 0.015 and not (index == 2 and 50 < hour < 58):
                off_hour_times = [at(hour, microseconds=1), at(hour + 0.5)]
                time = maybe_replace(at(hour), _EDGE_CASE_TIMES + off_hour_times, 0.02)
                row = (
                    time,
                    security,
                    *(
                        maybe_replace(price, _EDGE_CASE_NUMBERS, 0.015)
                        for price in prices
                    ),
                )
                snapshots += [row] * (2 if rng.random() < 0.03 else 1)
    snapshots += [
        (at(hour + 0.25), "quarter past", None, 5.0 + hour, 9.0) for hour in range(25)
    ]
    hours_with_duplicates = (0, 0, *range(3, 20), 19, 19)
    snapshots += [
        (at(hour), "doubled ends", 1.0, 2.0 + hour, 30.0)
        for hour in hours_with_duplicates
    ]
    snapshots += [
        (at(40), "sec_1", 1.0, rng.choice([2.0, 2.0, None]), 3.0) for _ in range(700)
    ]

    ticks = []
    for _ in range(1400):
        time, index = random_timestamp(), rng.randrange(len(_SECURITIES))
        security = _SECURITIES[index]
        base_price = mid_prices.get(
            (security, time and time.replace(minute=0, second=0, microsecond=0)), 5.0
        )
        price = maybe_replace(
            round(base_price * rng.gauss(1, 0.03), 1), [*_EDGE_CASE_NUMBERS, 1e4], 0.1
        )
        pair = maybe_replace(_PAIRS[index], _PAIRS + _EDGE_CASE_PAIRS, 0.15)
        ticks.append((time, maybe_replace(security, [None, "lone"]), price, pair))
    hot_key_prices = [9.5, 9.5, 9.5, 9.7, None]
    ticks += [
        (at(1), "sec_1", rng.choice(hot_key_prices), "AVOBEX") for _ in range(700)
    ]
    ticks += [(None, "sec_2", float(n % 3), "AVOBEX") for n in range(60)]

    def random_received_time() -> datetime | None:
        return rng.choice([None, at(100), at(101)])

    revised_quotes = [
        maybe_corrupt(make_quote(time, rng.choice(_PAIRS)))
        for time, *_ in rng.sample(quotes, 90)
    ]
    revised_quotes += [
        (*row[:2], 0.5) for row in rng.sample(quotes + revised_quotes, 60)
    ]
    revised_snapshots = [
        (
            maybe_replace(at(rng.randrange(-62, 58, 3)), [None, at(0.5)], 0.1),
            rng.choice([*_SECURITIES[2:5], None]),
            *(
                maybe_replace(30.0 + rng.randrange(3), _EDGE_CASE_NUMBERS, 0.05)
                for _ in range(3)
            ),
        )
        for _ in range(70)
    ]
    for feed in (ticks, quotes, snapshots):
        rng.shuffle(feed)
    return {
        "price_ticks": ticks,
        "spot_quotes": quotes,
        "ccy_rules": _RULES,
        "price_snapshots": snapshots,
        "text_price_ticks": [
            (text, "sec_1", 1.5, "AVOBEX") for text in _TEXT_TIMES * 2
        ],
        "rule_files": _RULE_FILES,
        "spot_revisions": [(*row, random_received_time()) for row in revised_quotes],
        "snapshot_revisions": [
            (*row, random_received_time()) for row in revised_snapshots
        ],
    }
