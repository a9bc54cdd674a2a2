"""Variants of the sample tables. All added rows and corrupted values are synthetic."""

import random
from datetime import datetime
from decimal import Decimal
from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

MODEL_TABLES = ("scorecard_bins", "scorecard_params")
LOAN_TABLES = (
    "raw_loans",
    "loan_csv_lines",
    "loan_applications",
    "scored_loans",
    "scored_results",
    "model_predictions",
)

NOON = datetime(2019, 6, 1, 12)
EMPLOYMENT = [None, "", "<1", " 10+", "100", "99999999999 years", "ça dépend"]
FREE_TEXT = [
    "",
    " ",
    "NA",
    '"',
    '""',
    "\\",
    'a\\"b',
    "a\r\nb",
    "a\rb",
    "\n",
    "#1",
    "\t",
    "\0x",
]

# Values to inject into random rows, by table and column.
EDGE_CASE_VALUES = {
    "raw_loans": {
        "loan_amnt": [None, nan, 9999999999.995, 9999999999.99, -5.0],
        "term": [None, "", "٣٦ months", "99999999999 months", "x36y60"],
        "int_rate": [
            None,
            "",
            "%",
            "+7.125%",
            "1e1",
            ".5",
            "9999.995%",
            "13.5\n",
            "-0.005 %",
        ],
        "installment": [nan, 2.675, 1.005, 0.0],
        "grade": [None, "", "𝒜𝒜", "AAA"],
        "emp_length": EMPLOYMENT,
        "annual_inc": [None, nan, 0.0, -0.0, -1.0, -20.0, 49999.5],
        "dti": [None, nan, 1e6],
        "total_pymnt": [None, nan, 1e13],
        "issue_d": [
            None,
            "",
            "dec-2018",
            "December-2018",
            "Dec-18",
            " Dec-2018",
            "Foo-2018",
        ],
        "addr_state": [None, ""],
        "emp_title": FREE_TEXT,
        "exported_at": [None, NOON],
    },
    "loan_applications": {
        "annual_inc": [None, Decimal("49999.50"), Decimal("24999.99"), Decimal("-3")],
        "int_rate": [None, Decimal("9.99"), Decimal("12.00")],
        "term": [None],
        "purpose": [None, ""],
        "emp_length": EMPLOYMENT,
        "issue_d": [None],
    },
    "scored_loans": {
        "predicted_proba": [
            0.0,
            1.0,
            0.5,
            5e-324,
            1e-300,
            *(k / 199 for k in (1, 7, 36, 100)),
        ],
        "credit_score": [300, 599, 600, 660, 899, 900],
        "loan_amnt": [None, nan],
        "int_rate": [None, nan],
        "annual_inc": [None, nan, 49999.5],
        "grade": [None, ""],
        "home_ownership": [None, ""],
        "term": [None],
        "issue_d": [None],
    },
    "scored_results": {
        "scored_at": [
            None,
            NOON,
            datetime(2019, 9, 29, 2, 30),
            datetime(2019, 12, 31, 23, 59, 59),
        ],
        "predicted_proba": [Decimal(0), Decimal(1)],
        "loan_id": [-1],
    },
    "model_predictions": {
        "predicted_proba": [None, nan, -0.1, 1.5, 0.0, 1.0, 0.1234565],
        "predicted_at": [None, NOON],
        "loan_id": [None, -1],
    },
}

# The column to skew in each table by assigning the same value to a third of the rows.
SKEWED_COLUMNS = {
    "raw_loans": "loan_id",
    "scored_loans": "credit_score",
    "scored_results": "loan_id",
    "model_predictions": "loan_id",
}

EDGE_CASE_FILES = {
    "Ünïcode.csv": [
        "loan_status,dti,emp_title,Grade,unused",
        'Fully Paid, 1.5 ,"a, ""b""",A',
        'Charged Off,"2","",B,',
        'Fully Paid,1e3,"NA"',
        "Fully Paid,.5, NA ,C,,",
        'Fully Paid,3,mid"quote,D',
        'Fully Paid,3,"tail"x,D',
        'Fully Paid,3,"open',
        "",
        " ",
        ",,,,",
        'Fully Paid,-4,"""",back\\slash',
    ],
    "header only.csv": ["loan_amnt,lonely"],
}


def read(data_dir: str) -> dict[str, pa.Table]:
    names = LOAN_TABLES + MODEL_TABLES
    return {name: pq.read_table(f"{data_dir}/{name}.parquet") for name in names}


def write(tables: dict[str, pa.Table], output_dir: Path, num_files: int = 3) -> str:
    """Write each table as a directory of part files, mimicking a distributed write."""
    for name, table in tables.items():
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(num_files):
            row_indices = pa.array(range(part, len(table), num_files), pa.int64())
            pq.write_table(table.take(row_indices), table_dir / f"part-{part}.parquet")
    return str(output_dir)


def make_edge_case_tables(data_dir: str) -> dict[str, pa.Table]:
    """Return the sample tables with skewed keys, duplicate rows and permitted edge-case values."""
    tables, rng = read(data_dir), random.Random(7)
    for name in LOAN_TABLES:
        rows = tables[name].to_pylist()
        if skewed_column := SKEWED_COLUMNS.get(name):
            for row in rng.sample(rows, len(rows) // 3):
                row[skewed_column] = rows[0][skewed_column]
        for column, values in EDGE_CASE_VALUES.get(name, {}).items():
            for value in values * 4:
                rng.choice(rows)[column] = value
        if name in ("raw_loans", "model_predictions"):
            rows += rng.sample(rows, 40)
        if name == "loan_csv_lines":
            rows += [
                {"file_name": file_name, "line_no": line_no**3, "line_text": line}
                for file_name, lines in EDGE_CASE_FILES.items()
                for line_no, line in enumerate(lines, start=1)
            ]
        tables[name] = pa.Table.from_pylist(rows, tables[name].schema)
    return tables


def make_empty_tables(data_dir: str) -> dict[str, pa.Table]:
    """Return empty loan tables alongside the unchanged model tables."""
    tables = read(data_dir)
    return tables | {name: tables[name].slice(0, 0) for name in LOAN_TABLES}


def make_fully_paid_tables(data_dir: str) -> dict[str, pa.Table]:
    """Return the sample tables filtered so that every closed loan is fully paid."""
    tables = read(data_dir)
    tables["raw_loans"] = tables["raw_loans"].filter(
        pc.field("loan_status") != "Charged Off"
    )
    for name in ("loan_applications", "scored_loans"):
        tables[name] = tables[name].filter(pc.field("bad_loan") == 0)
    return tables
