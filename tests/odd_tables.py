"""Small synthetic input tables with many edge-case values."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from tests.support import make_arrow_table, to_day_flags
from visitplan.functions.days import DAY_IDS, DAY_NAMES
from visitplan.sources.tables import SCHEMAS, table_path

SKEWED_CUSTOMER_ID = 7
CUSTOMER_IDS = [
    SKEWED_CUSTOMER_ID,
    0,
    -5,
    3_000_000_000,
    -(2**63),
    2**63 - 1,
    *range(100, 124),
]
# The last two values sort in opposite order by code point and by UTF-16 code unit.
PRODUCTS = [
    "7",
    "007",
    "10",
    "9",
    "a",
    "A",
    " a",
    "",
    "-",
    "x,y",
    'say "hi"',
    "back\\slash",
    "\0",
]
PRODUCTS += [
    "two\nlines",
    "cr\r\nlf",
    "\ttab",
    "é",
    "e\u0301",
    "b" * 2500,
    "Ａ",
    "\U0001f600",
]
RAW_IDS = [
    "+0007",
    " 7 ",
    "7.",
    "7.9",
    "-5.5",
    "-0",
    "4.92E+08",
    "1,494",
    "７",
    "7\n",
    "\t7",
]
RAW_IDS += [
    ".5",
    "+",
    "",
    " ",
    None,
    str(2**63),
    "0" * 40 + "7",
    "CustomerId",
    "#7",
    "\0",
]
RAW_FLAGS = [
    "1.0",
    "0.5",
    "+1",
    " 1 ",
    "2",
    "-1",
    "x",
    "true",
    "",
    None,
    str(2**31),
    "01",
]
RAW_DAY_NAMES = [" monday ", "TUESDAY", "Tue", "Sunday", "", None, "FRİDAY", "Friday\t"]
HEADER = "CustomerId,product,MONDAY,TUESDAY,WEDNESDAY,THURSDAY,FRIDAY,SATURDAY"
FILE_CONTENTS = [
    None,
    "",
    HEADER,
    f"\ufeff{HEADER}\r\n1,a,1,0,0,0,0,0\r\n\r\n1,a,1,0,0,0,0,0\r\n",
    f'\n\n{HEADER}\n2,"x,y",1,0,0,0,0,0\n2,"say ""hi""",,0,0,0,0,""\n{HEADER}\n \n2,short',
    f'{HEADER}\n3,"open,1,0,0,0,0,0\n3,mid"dle,1,0,0,0,0,0\n3,"a"b,1,0,0,0,0,0\n3,c,1,0,0,0,0,0,9',
    ' PRODUCT ,"customerid",product,Note,FRİDAY\np,4,ignored,"a, b",1\n,4,,,\n,,,,',
    f'bad"header\n5,a,1,0,0,0,0,0\n{HEADER}',
    '{}\n6,"{}",1,0,0,0,0,0\n6,lone\rreturn,1,0,0,0,0,0'.format(
        HEADER, 'q"",' * 20_000
    ),
]
START_TIME = datetime(2024, 4, 8)


def generate_tables(seed=11):
    """Return rows by table name, heavily skewed towards one customer and one of its products."""
    rng = random.Random(seed)
    pairs = _pairs(rng)
    eligibility = _eligibility(rng, pairs)
    return {
        "eligibility": eligibility,
        "eligibility_raw": [
            _to_raw_row(rng, row) for row in rng.sample(eligibility, 220)
        ],
        "eligibility_files": [
            (f"f {i}+.csv", START_TIME, text) for i, text in enumerate(FILE_CONTENTS)
        ],
        "eligibility_changes": _generate_changes(rng, pairs),
        "incumbent_schedule": [
            (*key, DAY_NAMES[day - 1] if day in DAY_IDS else rng.choice(RAW_DAY_NAMES))
            for *key, day in _generate_plan(rng, pairs, faults=0.3)
        ],
        "candidate_schedules": [
            (name, *row)
            for name, faults in [("b", 0.02), ("B", 0.02), ("", 0.1), ("sloppy", 0.6)]
            for row in _generate_plan(rng, pairs, faults)
        ]
        + [("void", None, "a", 1), ("void", 100, "a", 7), ("unnamed", 101, None, 2)],
        "manual_grids": _generate_grids(rng),
        "accounts": _generate_accounts(rng),
        "offer_log": _offers(rng, pairs),
        "orders": [
            (order_id, rng.choice([None, 1, 1, 2, 3, 4])) for order_id in range(30)
        ],
        "lineitem": [
            (
                rng.randrange(33),
                rng.choice([None, -13, 3, 10, 21]),
                _random_timestamp(rng, 0.1),
            )
            for _ in range(150)
        ],
    }


def write(output_dir, tables):
    """Write all input tables as Parquet. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(output_dir, name)
        )
    return str(output_dir)


def _sample_days(rng, days=DAY_IDS):
    return sorted(rng.sample(days, rng.randint(1, len(days))))


def _pairs(rng):
    pairs = {}
    for customer in CUSTOMER_IDS:
        customer_days, products = _sample_days(rng), rng.sample(
            PRODUCTS, rng.randint(1, 8)
        )
        if customer == SKEWED_CUSTOMER_ID:
            customer_days, products = DAY_IDS, PRODUCTS + [f"k{i}" for i in range(60)]
        pairs.update(
            {
                (customer, product): _sample_days(rng, customer_days)
                for product in products
            }
        )
    return pairs


def _random_key(rng, pairs):
    arbitrary_key = rng.choice([*CUSTOMER_IDS, 999, None]), rng.choice(
        [*PRODUCTS, None, None]
    )
    return rng.choice(
        [(SKEWED_CUSTOMER_ID, "a"), arbitrary_key, rng.choice(list(pairs))]
    )


def _random_edge_case_flags(rng):
    return tuple(rng.choice([0, 0, 0, 1, 1, 2, -1, None]) for _ in DAY_IDS)


def _random_timestamp(rng, missing=0.0):
    return (
        None
        if rng.random() < missing
        else START_TIME + timedelta(hours=12 * rng.randrange(40))
    )


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _eligibility(rng, pairs):
    rows = [(*key, *to_day_flags(days)) for key, days in pairs.items()]
    rows += [
        (*_random_key(rng, pairs), *_random_edge_case_flags(rng)) for _ in range(25)
    ]
    rows += [
        (500, "a", *to_day_flags([])),
        (501, "a", *[None] * 6),
        (502, None, *to_day_flags([2, 3])),
    ]
    return _add_duplicates(rng, [*rows, (None, "a", *to_day_flags([1]))])


def _to_raw_row(rng, row):
    def to_raw_value(value, edge_cases):
        return (
            rng.choice(edge_cases)
            if value is None or rng.random() < 0.08
            else str(value)
        )

    customer = to_raw_value(rng.choice([row[0]] * 4 + [None]), RAW_IDS)
    return customer, row[1], *(to_raw_value(flag, RAW_FLAGS) for flag in row[2:])


def _generate_plan(rng, pairs, faults):
    rows = []
    for key, days in pairs.items():
        if rng.random() > faults:
            rows.append((*key, rng.choice(days)))
        if rng.random() < faults:
            noise_key = rng.choice([key, _random_key(rng, pairs)])
            rows.append((*noise_key, rng.choice([*DAY_IDS, 0, 7, -1, None])))
    return rows


def _generate_changes(rng, pairs):
    operations = ["upsert"] * 6 + ["delete"] * 3 + ["UPSERT", None]
    rows = [
        (
            change_id,
            *_random_key(rng, pairs),
            rng.choice(operations),
            *_random_edge_case_flags(rng),
        )
        + (_random_timestamp(rng), START_TIME + timedelta(hours=2.5 * change_id))
        for change_id in range(-3, 150)
    ]
    return _add_duplicates(rng, rows)


def _generate_grids(rng):
    cells = [None, "", "-", " - ", "a,b", " a , a,, ", '"x,y"', "--,-,\t", "é, 007,7"]
    return [
        (rng.choice([None, 1, 1, 2, 3]), *rng.choices(cells, k=6)) for _ in range(12)
    ]


def _generate_accounts(rng):
    return [
        (
            customer,
            rng.choice([None, "", 'Café "Zed", Ltd', "two\nlines", " padded "]),
            rng.choice(
                [None, "", "unknown", "all", "Brä/vik=1%", "007", "North", "far" * 99]
            ),
            rng.choice([None, 1, 1, 1, 2, 100]),
            rng.choice([None, "", "all", "cafe", "kiosk's"]),
            (
                2
                if customer == SKEWED_CUSTOMER_ID
                else rng.choice([None, -1, 0, 1, 2, 2**31 - 1])
            ),
        )
        for customer in [*CUSTOMER_IDS[:-3], 500, 600]
    ]


def _offers(rng, pairs):
    rows = []
    for offer_id in range(-3, 300):
        offered_at = _random_timestamp(rng, missing=0.03)
        synced_at = (offered_at or START_TIME) + timedelta(
            hours=rng.choice([-1, 0, 1, 72, 72.001, 200])
        )
        response = rng.choice([True, False, None])
        rows.append(
            (offer_id, *_random_key(rng, pairs), offered_at, synced_at, response, None)
        )
    return _add_duplicates(rng, rows)
