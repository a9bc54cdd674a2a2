"""Schemas of the loan tables, as mappings from column name to SQL type."""

from collections.abc import Mapping

from riskloom import policy
from riskloom.functions.sqltext import quoted

# Typed table of closed loans, with one row per loan. `created_at` is added at load time.
LOAN_TABLE = {
    "loan_id": "bigint",
    "loan_amnt": "decimal(12,2)",
    "funded_amnt": "decimal(12,2)",
    "term": "int",
    "int_rate": "decimal(6,2)",
    "installment": "decimal(10,2)",
    "grade": "string",
    "emp_length": "string",
    "home_ownership": "string",
    "annual_inc": "decimal(14,2)",
    "verification_status": "string",
    "loan_status": "string",
    "dti": "decimal(8,2)",
    "delinq_2yrs": "int",
    "fico_range_low": "int",
    "fico_range_high": "int",
    "open_acc": "int",
    "pub_rec": "int",
    "revol_bal": "decimal(14,2)",
    "revol_util": "decimal(6,2)",
    "total_acc": "int",
    "out_prncp": "decimal(14,2)",
    "total_pymnt": "decimal(14,2)",
    "last_pymnt_amnt": "decimal(14,2)",
    "bad_loan": "smallint",
    "purpose": "string",
    "issue_d": "date",
}

# Maximum length, in characters, of the loan table's string columns.
LOAN_TEXT_WIDTHS = {
    "grade": 2,
    "emp_length": 20,
    "home_ownership": 20,
    "verification_status": 30,
    "loan_status": 20,
}

# Score history, with one row per loan scoring event.
SCORE_TABLE = {
    "score_id": "bigint",
    "loan_id": "bigint",
    "credit_score": "int",
    "risk_tier": "string",
    "predicted_proba": "decimal(8,6)",
    "scored_at": "timestamp_ntz",
}

# Raw loan columns that are read as strings. All others are read as doubles.
RAW_TEXT_COLUMNS = frozenset("""
    term int_rate grade emp_length home_ownership verification_status loan_status purpose issue_d
    emp_title
    """.split())
RAW_LOAN = {
    name: "string" if name in RAW_TEXT_COLUMNS else "double"
    for name in (*policy.LOAN_COLUMNS, *policy.CARRIED_COLUMNS, "emp_title")
}

# Schema of the cleaned loans when no columns are dropped.
CLEANED_LOAN = {
    policy.KEY: "bigint",
    **{name: RAW_LOAN[name] for name in policy.LOAN_COLUMNS},
    policy.LABEL: "int",
    **{name: RAW_LOAN[name] for name in policy.CARRIED_COLUMNS},
}

# The key and label, followed by the columns that feature engineering parses, caps or derives.
ENGINEERED_FEATURES = {
    policy.KEY: "bigint",
    policy.LABEL: "int",
    "term": "double",
    "int_rate": "double",
    "dti": "double",
    "payment_to_income": "double",
    "delinq_flag": "int",
    "fico_midpoint": "double",
    "loan_to_income": "double",
    "emp_length_numeric": "int",
    "annual_inc_log": "double",
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())
