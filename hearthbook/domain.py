"""Lending domain constants. Comparisons are case- and whitespace-sensitive."""

from datetime import datetime

PENDING = "Pending"
APPROVED = "Approved"
DECLINED = "Declined"
EXCEPTION_REVIEW = "Exception Review"
STATUSES = (PENDING, APPROVED, DECLINED, EXCEPTION_REVIEW)
OPEN_STATUSES = (PENDING, APPROVED)

OWNER_OCCUPIER = "Owner-Occupier"
INVESTMENT = "Investment"

PAYG = "PAYG"
SELF_EMPLOYED = "Self-Employed"
EMPLOYMENT_TYPES = (PAYG, SELF_EMPLOYED)

MIN_CREDIT_SCORE = 300
MAX_CREDIT_SCORE = 850
MAX_REASON_LENGTH = 2000

# Policy document categories.
CREDIT_SCORE_RULES = "Credit Score Rules"
LTV_LIMITS = "LTV Limits"
DTI_THRESHOLDS = "DTI Thresholds"
EMPLOYMENT_TYPE_REQUIREMENTS = "Employment Type Requirements"
LOAN_PURPOSE_RESTRICTIONS = "Loan Purpose Restrictions"

ADMIN_ROLE = "LENDING_ADMIN"
USER_ROLE = "LENDING_USER"
PRIVILEGED_ROLES = (ADMIN_ROLE, "ACCOUNTADMIN")

# The monitored agent and the warehouse it runs on.
AGENT = "LENDING_AGENT"
WAREHOUSE = "LENDING_WH"

# Jobs take the as-of time as a parameter so that runs are reproducible. All timestamps are UTC.
DEFAULT_AS_OF = datetime(2025, 3, 15)

LOAN_COLUMNS = (
    "application_id",
    "applicant_id",
    "loan_amount",
    "property_value",
    "loan_purpose",
    "status",
)
