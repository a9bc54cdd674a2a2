"""Lending policy and modelling defaults. Operators take these thresholds as arguments."""

from typing import NamedTuple

KEY = "loan_id"
LABEL = "bad_loan"

# A loan is closed, with a known outcome, only if its status is exactly GOOD_STATUS or BAD_STATUS.
GOOD_STATUS = "Fully Paid"
BAD_STATUS = "Charged Off"
OPEN_STATUS = "Current"

# Raw columns that are cleaned for modelling, in storage order.
LOAN_COLUMNS = tuple("""
    loan_amnt funded_amnt term int_rate installment grade emp_length home_ownership annual_inc
    verification_status loan_status dti delinq_2yrs fico_range_low fico_range_high open_acc
    pub_rec revol_bal revol_util total_acc out_prncp total_pymnt last_pymnt_amnt
    """.split())

# Reporting columns that pass through cleaning unchanged.
CARRIED_COLUMNS = ("purpose", "issue_d")

# Cleaned and derived columns that are eligible as model features.
CANDIDATE_FEATURES = tuple("""
    fico_midpoint dti revol_util int_rate loan_to_income payment_to_income annual_inc_log
    emp_length_numeric loan_amnt funded_amnt installment open_acc pub_rec revol_bal total_acc
    out_prncp total_pymnt last_pymnt_amnt delinq_flag term
    """.split())

# Features of the lender's saved scorecard, in display order.
SCORECARD_FEATURES = tuple(
    "int_rate term dti fico_range_low annual_inc revol_util loan_amnt open_acc".split()
)

# Repayment columns cause target leakage and are not available at origination.
REPAYMENT_COLUMNS = ("out_prncp", "total_pymnt", "last_pymnt_amnt")
ORIGINATION_FEATURES = tuple(
    name for name in CANDIDATE_FEATURES if name not in REPAYMENT_COLUMNS
)

# Preprocessing and training defaults.
MAX_MISSING_SHARE = 0.40
DTI_CAP_QUANTILE = 0.99
MIN_BIN_SHARE = 0.05

# Relative rank error allowed for candidate cut points. Approximate quantiles need fewer scans.
CUT_TOLERANCE = 0.01

IV_FLOOR = 0.10
TEST_SHARE = 0.30
SEED = 42

# Score scaling: BASE_SCORE at good:bad odds of BASE_ODDS, plus POINTS_TO_DOUBLE_ODDS per doubling.
BASE_SCORE = 600
POINTS_TO_DOUBLE_ODDS = 20
BASE_ODDS = 1 / 19
MIN_SCORE = 300
MAX_SCORE = 900
APPROVAL_CUTOFF = 660


class Tier(NamedTuple):
    """A named score range with inclusive bounds."""

    name: str
    low: int
    high: int


# Risk tiers, from lowest to highest risk.
RISK_TIERS = (
    Tier("Super Prime", 800, 900),
    Tier("Prime", 720, 799),
    Tier("Near Prime", 660, 719),
    Tier("Subprime", 600, 659),
    Tier("Deep Subprime", 300, 599),
)
