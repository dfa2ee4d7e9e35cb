"""Small synthetic input tables that cover edge cases.

Values are sampled from short lists, so nulls, zeros, ties, duplicates and weights that sum to
exactly zero are common. Every table is skewed, with one key holding at least a third of the rows.
The CSV text is deliberately malformed.
"""

import datetime
import random

from basketry.defaults import YEARS
from tests.support import write_tables

CATEGORIES = ["rent"] * 8 + [
    "food",
    "Food",
    "food ",
    "tech",
    "fresh",
    "loop_a",
    "unlisted",
    None,
]
GOOD_PRICES = [0.5, 1.0, 1.0, 1.25, 1.3, 1.7, 2.0, 4.0, 9.99, 250.0]
BAD_PRICES = [None, None, None, 0.0, -2.0]
GOOD_WEIGHTS = [0.25, 1.0, 2.0, 3.0, 40.0]
BAD_WEIGHTS = [None, 0.0, -1.0, -2.0]
EDGE_CASE_ITEMS = [
    None,
    None,
    "",
    " item 0",
    "ITEM 0",
    'größe 15", 特価',
    "\U0001f600",
    "～",
    "x" * 3000,
]
EDGE_CASE_PRICE_CELLS = [
    *(
        " 1.5 ",
        '"+2."',
        ".5E+1",
        '""',
        " ",
        "$10",
        '"$1,200.50"',
        "-€3",
        "n/a",
        "NaN",
        "1e999",
    ),
    *("9" * 400, "1d", "0x1p3", "１", "1\t", "12%", '"1', '"1"x', '1"', "1,2"),
    *("1\r", "1\N{LINE SEPARATOR}"),
]
EDGE_CASE_OFFICIAL_LINES = [
    *(
        '" +2027 ",1,',
        ",1,",
        "2020,1,",
        "2027.0,1,",
        "9" * 20 + ",1,",
        "2027,1",
        " ",
        "2027;1;0",
    ),
    *("2027,x,y", "2027,1,0\r", "year,level,growth"),
]
HEADER = "item,category,prices and weights"
START = datetime.datetime(2026, 1, 1)


def _sample_value(rng, valid_values, invalid_values, error_rate):
    return rng.choice(invalid_values if rng.random() < error_rate else valid_values)


def _generate_basket(rng, n_items, error_rate):
    """Generate rows of ``item, category``, six prices and six weights."""
    items = [f"item {i}" for i in range(n_items)]
    items += rng.sample(EDGE_CASE_ITEMS, 2) if error_rate else []
    return [
        (
            item,
            rng.choice(CATEGORIES),
            *(_sample_value(rng, GOOD_PRICES, BAD_PRICES, error_rate) for _ in YEARS),
            *(_sample_value(rng, GOOD_WEIGHTS, BAD_WEIGHTS, error_rate) for _ in YEARS),
        )
        for item in items
    ]


def _generate_baskets(rng):
    base_row = ("item 0", "rent", *[2.0] * 6, *[1.0] * 6)
    edge_case_baskets = [
        _generate_basket(rng, 160, 0),
        [base_row] * 90,
        [base_row],
        [(None, *base_row[1:])] * 2,
        [base_row, ("item 1", "food", *[3.0] * 6, *[-1.0] * 6)],
        [("item 0", None, *[None] * 12)],
        [("item 0", "rent", *[1.0] * 5, -1.0, *[1.0] * 6)],
        [base_row, ("item 1", "rent", *[1.0] * 4, 0.0, 1.0, *[1.0] * 6)],
        [base_row, ("item 1", "rent", 0.0, None, *[1.0] * 4, *[1.0] * 6)],
    ]
    random_baskets = [
        _generate_basket(rng, rng.randint(1, 5), rng.choice([0, 0.1, 0.3]))
        for _ in range(30)
    ]
    return dict(enumerate(edge_case_baskets + random_baskets, start=1))


def _generate_panel(rng):
    rows = []
    for basket_id, items in _generate_baskets(rng).items():
        year_offset = rng.choice([-7, -2, -1, 0, 0, 0, 1]) if basket_id > 9 else 0
        missing_year = rng.choice([None, None, 2020, 2022]) if basket_id > 9 else None
        for item, category, *values in items:
            rows += [
                (
                    basket_id,
                    item,
                    category,
                    year + year_offset,
                    values[i],
                    values[6 + i],
                )
                for i, year in enumerate(YEARS)
                if year + year_offset != missing_year and rng.random() < 0.9
            ]
    duplicates = [
        (2, "item 0", "rent", 2020, 2.0, 1.0),
        (1, None, None, 2021, 1.0, 0.25),
    ]
    return rows + duplicates * 700


def _revisions(rng):
    rows = []
    for revision_id in range(240):
        hot_key = (1, "item 1", 2021)
        other_key = (
            rng.randint(1, 44),
            f"item {rng.randint(0, 2)}",
            rng.choice([2019, *YEARS]),
        )
        revised_at = START + datetime.timedelta(
            days=rng.choice([-1, 0, 90, 90, 181, 300])
        )
        rows.append(
            (
                revision_id,
                *(hot_key if revision_id % 3 == 0 else other_key),
                rng.random() < 0.3,
                rng.choice(CATEGORIES),
                _sample_value(rng, GOOD_PRICES, BAD_PRICES, 0.1),
                _sample_value(rng, GOOD_WEIGHTS, BAD_WEIGHTS, 0.1),
                revised_at,
                revised_at + datetime.timedelta(days=rng.choice([0, 0, 1, 120])),
            )
        )
    corrections = [
        (300 + y, 2, "item 0", y, False, None, 2.0, 1.0, START, START) for y in YEARS
    ]
    deletes = [
        (400 + y, 3, "item 0", y, True, None, None, None, START, START) for y in YEARS
    ]
    return rows + rng.sample(rows, 20) + corrections + deletes


def _format_csv_cell(value):
    if isinstance(value, str):
        return (
            '"' + value.replace('"', '""') + '"' if "," in value or not value else value
        )
    return "" if value is None else str(value)


def _generate_delivery_lines(rng):
    official = ["year,level,growth"]
    official += [f"{year},{1 + (year - 2020) / 32},0.03" for year in range(2019, 2027)]
    valid_basket = [HEADER, "a,b" + ",1" * 12]
    deliveries = [
        {
            "basket": [HEADER, *(",".join(map(_format_csv_cell, row)) for row in rows)],
            "official": official,
        }
        for rows in _generate_baskets(rng).values()
    ]
    for cell in EDGE_CASE_PRICE_CELLS:
        deliveries.append(
            {
                "basket": [*valid_basket, f"c,d,1,{cell}" + ",1" * 10],
                "official": official,
            }
        )
    for line in EDGE_CASE_OFFICIAL_LINES:
        deliveries.append({"basket": valid_basket, "official": [*official, "", line]})
    deliveries += [
        {"basket": ["\ufeff" + HEADER], "official": official},
        {
            "basket": ["", *valid_basket[1:], '"q""q","a,""b"""' + ",2" * 12],
            "official": official[:1],
        },
        {
            "basket": [*valid_basket, '"' + '""' * 20000 + '",b' + ",1" * 12],
            "official": official,
        },
        {"basket": valid_basket, "Official": official},
        {"official": official},
        {"notes": ["one", "two"]},
    ]
    return [
        (delivery_id, file_kind, line_number, text + ("\r" if delivery_id % 2 else ""))
        for delivery_id, files in enumerate(deliveries)
        for file_kind, lines in files.items()
        for line_number, text in enumerate(lines, start=1)
    ]


def _generate_report_lines(rng):
    columns = ["year", "index_fixed", "index_chain", "official_index"]
    levels = [
        "1",
        "1.0625",
        "1.125",
        " 0.9375\t",
        "1.0000000001",
        "0.9999",
        "2e0",
        "-1",
        "1234.5",
    ]
    invalid_levels = ["", "0", "n/a", "NaN", "Infinity", "1e999", '"1"']
    rows = []
    for report_id in range(30):
        for edition in (
            rng.sample([1, 2, 5], rng.randint(1, 3)) if report_id else [1, 2]
        ):
            header = rng.sample(columns, 4) + rng.choice(
                [[], [], ["note"], ["index_fixed"]]
            )
            header[0] = (
                rng.choice([header[0]] * 5 + [header[0].upper()])
                if report_id
                else header[0]
            )
            lines = [*rng.choice([[], [], [" \t\r"]]), " , ".join(header)]
            for _ in range(rng.choice([0, 1, 2, 4]) if report_id else 150):
                cells = [
                    (
                        rng.choice(["2020", "+2021", "2022", " 2023", "2024.0", ""])
                        if column == "year"
                        else _sample_value(rng, levels, invalid_levels, 0.2)
                    )
                    for column in header
                ]
                lines += [
                    ",".join(cells[: rng.choice([2, 5, 5, 5])]),
                    *rng.choice([[], [], [""]]),
                ]
            line_ending = rng.choice(["", "\r"])
            rows += [
                (report_id, edition, 2 * i + 1, text + line_ending)
                for i, text in enumerate(lines)
            ]
    return [*rows, (7, 9, 1, " "), (8, 3, 1, "")]


def _generate_quotes(rng):
    rows = []
    for quote_id in range(1500):
        is_hot_key = quote_id % 5 < 2
        basket_id = 1 if is_hot_key else rng.choice([1, 2, 3, *range(10, 18), 99])
        item = (
            "item 0"
            if is_hot_key
            else rng.choice(["item 0", "item 1", "item 2", "", None])
        )
        observed_at = datetime.datetime(
            rng.choice([2019, 2020, 2020, 2021, 2021, 2023, 2025]),
            rng.choice([1, 2, 3, 12]),
            rng.choice([1, 28]),
            rng.choice([0, 23]),
        )
        rows.append(
            (
                quote_id,
                basket_id,
                "local item" if basket_id == 12 else item,
                1 if is_hot_key else rng.choice([1, 2, None]),
                observed_at,
                observed_at + datetime.timedelta(hours=rng.choice([1, 48, 49, 20000])),
                _sample_value(rng, GOOD_PRICES[:8], BAD_PRICES, 0.1),
                _sample_value(rng, GOOD_WEIGHTS, BAD_WEIGHTS, 0.1),
                rng.choice([True, False, False, None]),
                rng.choice([True, False, None, None]),
            )
        )
    return rows + rng.sample(rows, 60) + rows[:1] * 300


def _generate_official_series(rng):
    def sample_level():
        return _sample_value(rng, [1.0, 1.0, 1.1, 1.3, 250.0], [None, 0.0, -1.0], 0.15)

    yearly = [
        (
            series_id,
            year,
            1.0 if series_id == 2 else sample_level(),
            rng.choice([None, 0.02, 3.5]),
        )
        for series_id in range(1, 9)
        for year in range(2018, 2027)
        if rng.random() < 0.85
    ]
    monthly = [
        (
            series_id,
            year,
            month,
            sample_level() if series_id > 3 else 100.0 + month + rng.randint(0, 9),
        )
        for series_id in range(1, 7)
        for year in range(2020 + series_id // 5, 2024)
        for month in range(1, 13)
        if rng.random() < (1 if series_id == 1 else 0.96)
    ]
    return yearly + yearly[:1] * 40, monthly + monthly[:1] * 150


def _generate_catalog(rng):
    successors = {f"item {n}": f"item {n + 1}" for n in range(40)}
    successors |= {f"item {n}": "item 3" for n in range(60, 140)}
    successors |= {"item 50": "item 51", "item 51": "item 52", "item 52": "item 50"}
    successors |= {
        "item 49": "item 50",
        "item 53": "item 53",
        "item 54": "gone",
        "": "item 54",
    }
    return [
        (
            item,
            rng.choice([None, "Plain loaf", " PLAIN  LOAF\t", "studio flat"]),
            rng.choice([None, "North", "South"]),
            (
                rng.choice([None, 0.0, 0.5, 1.0, 1.0, 6.0, 12.0, 12.0])
                if i > 3
                else 1.0 + i
            ),
            rng.choice([None, 1, 2, 3, 4, 5]) if i > 3 else 2,
            datetime.date(rng.choice([2020, 2024, 2025]), 1, 1),
            successors.get(item),
            rng.choice(CATEGORIES) if i > 3 else "rent",
        )
        for i, item in enumerate([*(f"item {n}" for n in range(150)), ""])
    ]


def _generate_orders_and_lines(rng):
    def sample_amount():
        return _sample_value(
            rng, GOOD_PRICES, [None, 0.0, -1.0, float("nan"), float("inf")], 0.15
        )

    def sample_date(*years):
        return rng.choice([None, *(datetime.datetime(year, 6, 1) for year in years)])

    part_keys = [1, 1, 1, 1, 2, 3, 4, 5, 9, None]
    years = (1994, 1995, 1996, 1998)
    lines = [
        (rng.choice(part_keys), sample_amount(), sample_amount(), sample_date(*years))
        for _ in range(200)
    ]
    return lines, [
        (sample_amount(), sample_date(1993, 1995, 1997, 1998)) for _ in range(40)
    ]


def write_edge_case_tables(output_dir, seed=0):
    """Write all input tables to ``output_dir`` and return its path."""
    rng = random.Random(seed)
    yearly, monthly = _generate_official_series(rng)
    order_lines, orders = _generate_orders_and_lines(rng)
    tables = {
        "basket_wide": [
            (basket_id, *row)
            for basket_id, rows in _generate_baskets(rng).items()
            for row in rows
        ],
        "basket_panel": _generate_panel(rng),
        "panel_revisions": _revisions(rng),
        "delivery_lines": _generate_delivery_lines(rng),
        "report_lines": _generate_report_lines(rng),
        "price_quotes": _generate_quotes(rng),
        "official_yearly": yearly,
        "official_monthly": monthly,
        "item_catalog": _generate_catalog(rng),
        "baskets": [(1, "students", "north", 1, 900), (12, "retirees", "island", 2, 5)]
        + [
            (
                basket_id,
                rng.choice(["students", "Students", "retirees", None]),
                rng.choice(["north", "south", "west", None]),
                rng.choice([1] * 6 + [2, 3, 4, 5, 6, 77, None]),
                rng.choice([1, 20, 20, 300, 0, None]),
            )
            for basket_id in [*range(2, 12), *range(14, 45)]
        ],
        "category_tree": [
            ("all", None, None),
            ("home", "all", None),
            ("rent", "home", 30.0),
            ("fresh", "food", 4.0),
            ("food", "all", 10.0),
            ("tech", "not in the tree", 0.0),
            ("loop_a", "loop_b", 2.0),
            ("loop_b", "loop_c", None),
            ("loop_c", "loop_a", None),
            ("Food", "Food", 1.0),
            ("unused", "all", 5.0),
        ],
        "lineitem": order_lines,
        "orders": orders,
        "part": [
            (1, "a", "x"),
            (2, "a", None),
            (3, None, "a"),
            (4, None, None),
            (5, "a", "x"),
        ],
    }
    tables["replacement_panel"] = tables["basket_panel"]
    return write_tables(
        output_dir, **{name: rng.sample(r, len(r)) for name, r in tables.items()}
    )
