"""Generate small edge-case input tables: nulls, duplicates, ties, skewed keys and malformed text.

All names, addresses and corrupted lines are synthetic test data.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.plans.inputs import SCHEMAS
from millrace.sources.table import as_struct

NAN = float("nan")

EMPLOYEE_IDS = [
    None,
    "E1",
    "E1",
    "E1",
    "E2",
    "e2",
    "E2 ",
    "E7",
    *(f"E{n}" for n in range(10, 22)),
]
NAMES = [None, "Ada", " ada", "Zoë", "Zoe\u0308", '"Q"', "\\N", "😀", "\uffee"]
DEPARTMENTS = [
    None,
    "Print Shop",
    "print shop",
    "Field Operations",
    "Lab",
    "Lab",
    "Lab ",
]
SALARIES = [
    None,
    "0",
    "-12.5",
    "9999.99",
    "10000",
    "10000",
    "8333333.33",
    "8333333.34",
    "420.07",
]
HIRE_DATES = [
    None,
    *"0001-01-01 1582-10-10 2018-01-01 2018-12-31 2019-12-31 2020-01-01 2020-12-31".split(),
    *"2022-01-01 2022-01-02 2022-12-31 2023-01-01 2023-12-31 2024-02-29 2025-01-01".split(),
]
LOCATIONS = [None, "A-B", "A-B-C", "A", "-", "A-", "-B", "A–B", "a - b"]
INVALID_NUMBERS = [
    "n/a",
    " 1",
    "1 ",
    "1e3",
    ".5",
    "5.",
    "NaN",
    "1d",
    "٣",
    "--1",
    "1\u2028",
]
INVALID_DATES = [
    "2023-02-29",
    "2024-1-1",
    "2024",
    "0000-01-01",
    "2024-01-01T00:00",
    " 2024-01-01",
]
FILE_NAMES = [
    "a b.csv",
    "_a.csv",
    ".b.gz",
    "../c.csv",
    "d/é%2F+=.csv",
    "e[1]{*}?:#.csv",
    "007",
]

INVALID_JSON_DOCUMENTS = [
    None,
    *(
        "",
        "  ",
        "[",
        '[{"a": 1}',
        "[] []",
        "[1]]",
        "[1],[2]",
        "1 2",
        "[1,]",
        "[NaN]",
        "{'a': 1}",
    ),
    *(
        '[{"a": 1, "a": 1}]',
        '{"companies": {"A": {}, "\\u0041": {}}}',
        '["a\nb"]',
        "[01]",
    ),
]
MINIMAL_JSON_DOCUMENTS = [
    "null",
    "7",
    "-1.5e3",
    '"text"',
    "true",
    "[]",
    "{}",
    " [ ] ",
    '{"companies": []}',
]
JSON_NUMBERS = [
    None,
    0,
    0,
    1,
    2,
    2.5,
    -2.5,
    10.25,
    1e-07,
    "3",
    "+4.50",
    "1e2",
    " 5",
    True,
    {},
    [1],
]

PRODUCT_IDS = [
    None,
    "P1",
    "P1",
    "P1",
    "P1",
    "p1",
    "P2",
    "P2",
    *(f"P{n}" for n in range(3, 14)),
]
PRODUCT_VALUES = [
    ["Kettle", "Kettle", "Kettle", 'Pan 12"', None],
    ["Home", "Home", "Home", None],
    [9.5, 9.5, 9.5, 0.0, -0.0, None],
    [3.0, 3.0, 3.0, 3.0, -1.0, None],
    ["Acme", "Acme", "Acme", "Acme", "acme", None],
    [NAN, NAN, NAN, NAN, 4.5, None],
]

BASE_TIMESTAMP = datetime(2024, 12, 1, 8)


def tables(seed):
    """Generate rows for each input table, satisfying only the constraints real inputs guarantee."""
    rng = Random(seed)
    changes, statements = _generate_change_history(rng)
    rows_by_table = {
        "employee_raw": [_generate_raw_employee(rng) for _ in range(90)]
        + [(None,) * 7] * 2,
        "employee_stage": _generate_staged_lines(
            rng, FILE_NAMES, _generate_employee_csv_line
        ),
        "employee_changes": changes,
        "statement_log": statements,
        "purchase_docs": _generate_staged_documents(rng, _generate_purchase_document),
        "company_docs": _generate_staged_documents(rng, _generate_company_document),
        "product_stage": _generate_staged_product_lines(rng),
        "product_src": [
            (row_id, rng.choice([-3, 1, 2, 9, 10]), *generate_product(rng))
            for row_id in rng.sample(range(-500, 500), 160)
        ],
        "product_tgt": [generate_product(rng) for _ in range(16)],
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table | {"json_stage": _generate_json_file_lines(rng)}


def write_tables(folder, rows_by_table):
    """Write all input tables to `folder`; those missing from `rows_by_table` are written empty."""
    for name, columns in SCHEMAS.items():
        schema = to_arrow_schema(as_struct(columns))
        rows = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def generate_product(rng):
    return (rng.choice(PRODUCT_IDS), *map(rng.choice, PRODUCT_VALUES))


def _generate_employee_fields(rng):
    choices = [EMPLOYEE_IDS, NAMES, NAMES, DEPARTMENTS, SALARIES, HIRE_DATES, LOCATIONS]
    return [rng.choice(values) for values in choices]


def _generate_raw_employee(rng):
    *leading_fields, salary, hire_date, location = _generate_employee_fields(rng)
    return (
        *leading_fields,
        salary and Decimal(salary),
        hire_date and date.fromisoformat(hire_date),
        location,
    )


def _generate_employee_csv_line(rng):
    fields = _generate_employee_fields(rng)
    fields[0] = rng.choice([fields[0], fields[0], "E90", "E91"])
    if rng.random() < 0.1:
        fields[4] = rng.choice(
            [*INVALID_NUMBERS, "99999999.995", "99999999.994", "+0.005"]
        )
    if rng.random() < 0.05:
        fields[5] = rng.choice(INVALID_DATES)
    return ",".join(field or "" for field in fields)


def _generate_product_csv_line(rng):
    fields = ["" if value is None else str(value) for value in generate_product(rng)]
    fields[6] = fields[6].replace("nan", "4")
    if rng.random() < 0.1:
        fields[rng.choice([3, 4, 6])] = rng.choice(INVALID_NUMBERS)
    return ",".join(fields)


def _generate_staged_lines(rng, file_names, make_line):
    """Generate 1 to 40 staged lines per file, starting with a header, blank or data-like line."""
    rows = []
    for file_name in file_names:
        uploaded_at = BASE_TIMESTAMP + timedelta(days=rng.randrange(2))
        lines = [rng.choice(["id,name", "", make_line(rng)])]
        for _ in range(rng.choice([0, 3, 20, 39])):
            line = make_line(rng)
            lines.append(
                rng.choice([line] * 30 + ["", "  ", f"{line},", lines[0], lines[-1]])
            )
        rows += [
            (file_name, line_no, uploaded_at, text)
            for line_no, text in enumerate(lines, 1)
        ]
    return rows


def _generate_staged_product_lines(rng):
    file_names = [
        "product_fulldata.csv",
        "b/product_changedata.csv",
        "B/my_product_fulldata.csv",
    ]
    return [
        (*line, load_id)
        for load_id in (-2, -1, 9, 10)
        for line in _generate_staged_lines(
            rng,
            [f"{load_id}/{name}" for name in file_names],
            _generate_product_csv_line,
        )
    ]


def _generate_change_history(rng):
    changes, statements, live_rows = [], [], {}
    row_ids = iter(rng.sample(range(1000), 1000))
    operations = "INSERT DELETE INSERT UPDATE UPDATE DELETE INSERT DELETE INSERT UPDATE UPDATE".split()
    for step, operation in enumerate(operations, 1):
        seq = step * 3
        statements.append(
            (seq, f"stmt/{step}", operation, BASE_TIMESTAMP + timedelta(hours=step))
        )
        num_rows = 0 if step == 5 else rng.randrange(5, 25)
        if operation != "INSERT":
            for row_id in rng.sample(sorted(live_rows), min(num_rows, len(live_rows))):
                changes.append((row_id, seq, "DELETE", *live_rows.pop(row_id)))
        for _ in range(0 if operation == "DELETE" else num_rows):
            choices = [
                EMPLOYEE_IDS,
                ["Ada"],
                [None],
                DEPARTMENTS[:3],
                [NAN, None],
                [None],
            ]
            row_id = next(row_ids)
            row = tuple(map(rng.choice, choices))
            live_rows[row_id] = row
            changes.append((row_id, seq, "INSERT", *row))
    return changes, statements


def _generate_staged_documents(rng, make_document):
    documents = [
        json.dumps(make_document(rng), ensure_ascii=bool(n % 2), indent=n % 3 or None)
        for n in range(30)
    ]
    documents += [documents[0], *INVALID_JSON_DOCUMENTS, *MINIMAL_JSON_DOCUMENTS]
    files = [
        (name, BASE_TIMESTAMP + timedelta(hours=9 * n))
        for n, name in enumerate(FILE_NAMES)
    ]
    doc_ids = rng.sample(range(-50, 500), len(documents))
    return [
        (doc_id, *rng.choice(files), text) for doc_id, text in zip(doc_ids, documents)
    ]


def _generate_json_file_lines(rng):
    documents = _generate_staged_documents(rng, _generate_purchase_document)[24:]
    documents += _generate_staged_documents(rng, _generate_company_document)[:6]
    return [
        (f"{name}{'/long' * 60 * (index % 2)}{index}", line_no, uploaded_at, line)
        for index, (_, name, uploaded_at, text) in enumerate(documents)
        for line_no, line in enumerate((text or "").split("\n"), 1)
    ][::-1]


def _generate_json_object(rng, choices):
    """Generate an object with most of the keys in `choices`, occasionally in the wrong case."""
    names = [name for name in choices if rng.random() < 0.9]
    rng.shuffle(names)
    return {
        name.title() if rng.random() < 0.03 else name: rng.choice(choices[name])
        for name in names
    }


def _generate_purchase_document(rng):
    nested = "end"
    for level in range(rng.randrange(18)):
        nested = (
            [nested, nested] if level % 8 == 0 else {"a.b" if level % 3 else "": nested}
        )
    emails = [None, "", " ", "É@x.example", " é@X.example ", "\té@x.example"]
    choices = {
        "customerid": [
            *range(40),
            *[7] * 20,
            None,
            "guest",
            "8.5",
            -0.5,
            2**63 - 1,
            2**63,
        ],
        "name": [*NAMES, 12, False, "line\nbreak"],
        "email": [*emails, *(f"{n}@x.example" for n in range(90))],
        "region": [None, "North", "North", "north", "", "😀", "\uffee"],
        "country": [None, *"ABCDEFG"],
        "productname": [None, "Kettle", "kettle", 'Pan 12"'],
        "productbrand": [None, "Acme", "Bolt"],
        "category": ["Home", None],
        "quantity": JSON_NUMBERS,
        "priceperunit": JSON_NUMBERS,
        "totalsales": JSON_NUMBERS,
        "purchasemode": ["Web"],
        "modeofpayment": ["Card", ""],
        "purchasedate": [*HIRE_DATES[-6:] * 3, None, *INVALID_DATES, 20240101],
        "extra": [nested, None, [], {}],
    }
    elements = [_generate_json_object(rng, choices) for _ in range(rng.randrange(8))]
    return elements + rng.choice(
        [[], [], elements[:1], [None, "void", [{"quantity": 1}]]]
    )


def _generate_company_document(rng):
    def make_nested_level(keys, make_entry):
        if rng.random() < 0.15:
            return rng.choice([None, {}, "withheld", [make_entry(), make_entry()], 3])
        sampled_keys = rng.sample(keys, rng.randrange(1, 4))
        return {
            key: make_entry() if rng.random() < 0.9 else None for key in sampled_keys
        }

    def make_product():
        return _generate_json_object(
            rng, {"units_sold": JSON_NUMBERS, "revenue": JSON_NUMBERS}
        )

    def make_region():
        products = make_nested_level(
            ["laptop", "Laptop", "smartphone", "a.b", ""], make_product
        )
        return _generate_json_object(
            rng, {"total_sales": JSON_NUMBERS, "products": [products]}
        )

    def make_company():
        choices = {
            "sales_period": ["2024-Q1", "2024-Q1", "2024-q1", 2024, None],
            "total_revenue": JSON_NUMBERS,
            "total_units_sold": JSON_NUMBERS,
            "regions": [
                make_nested_level(
                    ["north", "north ", "süd", "😀", "\uffee"], make_region
                )
            ],
        }
        return _generate_json_object(rng, choices)

    return _generate_json_object(
        rng,
        {"companies": [make_nested_level(["A", "a", 'B "Ltd."', "C$"], make_company)]},
    )
