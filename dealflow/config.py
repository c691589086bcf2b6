"""Business constants shared by every job: calendar, defaults, code maps and cut-offs.

All values are plain data so a job can be re-run for another reporting date or
with other defaults without touching the transformation code.
"""

from __future__ import annotations

import datetime as _dt

# Reporting date that replaces the wall clock in every "days since" and
# trailing-window computation, so a rerun gives the same answer.
AS_OF = _dt.date(2024, 12, 31)

# Only this text layout is accepted for dates in the raw extracts.
DATE_FORMAT = "yyyy-MM-dd"

# Canonical spelling of each division, keyed by the trimmed, upper-cased text.
DIVISIONS = ["TalentEdge", "CreativeMotion", "PulseMedia", "BrandVault"]
DIVISION_CANONICAL = {d.upper(): d for d in DIVISIONS}

# Funnel stages in order; both closed stages share the last position.
STAGE_ORDER = {
    "Lead": 1,
    "Qualified Lead": 2,
    "Opportunity": 3,
    "Negotiation": 4,
    "Closed Won": 5,
    "Closed Lost": 5,
}
OPEN_STAGES = ["Lead", "Qualified Lead", "Opportunity", "Negotiation"]

# Fixed integer codes of the categorical model inputs; anything else is -1.
DEAL_TYPE_CODES = {"New Business": 0, "New": 0, "Renewal": 1, "Upsell": 2, "Cross-sell": 3}
DIVISION_CODES = {"TalentEdge": 0, "CreativeMotion": 1, "PulseMedia": 2, "BrandVault": 3}
REGION_CODES = {
    "NORTH AMERICA": 0, "NA": 0,
    "EUROPE": 1, "EU": 1,
    "INDIA": 2, "IN": 2,
    "ASIA PACIFIC": 3, "APAC": 3,
    "AUSTRALIA": 4, "AU": 4,
}

# Agent seniority labels for levels 1-5.
SENIORITY_LABELS = {1: "Junior", 2: "Mid", 3: "Senior", 4: "Director", 5: "VP/Head"}

# Defaults for missing values in the cleaned and aggregated layers.
DEFAULTS = {
    "account_tier": 3,
    "number_of_employees": 0,
    "is_active": 1,
    "seniority_level": 2,
    "target_deals_per_year": 20,
    "discount_pct": 0.0,
    "is_renewal": 0,
    "is_open": 0,
    "is_negotiated": 0,
    "is_outbound": 1,
    "days_since_deal_created": 0,
    "contract_duration_months": 12,
    "has_royalty_clause": 0,
    "number_of_revisions": 0,
    "is_regression": 0,
    "is_primary_contact": 0,
    "is_decision_maker": 0,
    "win_rate": 0.0,
    "open_deals": 0,
    "total_activities": 0,
    "days_since_activity": 999,
    "last_activity_date": _dt.date(1900, 1, 1),
}

# Trailing windows.
TRAILING_MONTHS = 12
RECENT_ACTIVITY_DAYS = 14

# Chronological split: closed deals created up to this year train the model.
TRAIN_LAST_YEAR = 2022

# Probability bands of the classifier and of the retrieval scorer.
BAND_HIGH = 0.70
BAND_MEDIUM = 0.40

# Threshold tuning.
DEFAULT_THRESHOLD = 0.38
FN_COST = 50.0
FP_COST = 1.0

# Comparison of the two scorers.
MAX_MODEL_DELTA = 0.25

# Report cut-offs.
QUADRANT_P_CUT = 0.60
OVERLOAD_OPEN_DEALS = 30
WORKLOAD_RATE_CUT = 0.60
LEADERBOARD_MIN_WON = 5
AT_RISK_SILENT_DAYS = 90
RISK_TABLE_SILENT_DAYS = 60
COVERAGE_AMBER = 2.0
COVERAGE_GREEN = 4.0
LATE_ARRIVAL_DAYS = 7

# Model inputs, in the order the model sees them.
FEATURE_COLS = [
    "deal_value_log",
    "discount_pct",
    "discount_risk_score",
    "deal_size_relative_to_client_avg",
    "deal_type_encoded",
    "division_encoded",
    "region_encoded",
    "is_renewal",
    "total_days_in_funnel",
    "days_in_negotiation_stage",
    "days_in_opportunity_stage",
    "created_month",
    "is_fiscal_quarter_end_period",
    "line_item_count",
    "has_usage_rights",
    "has_minimum_guarantee",
    "deal_velocity_score",
    "agent_trailing_12m_win_rate",
    "agent_seniority_level",
    "agent_current_open_deals",
    "agent_win_rate_this_division",
    "is_vertical_specialist",
    "client_win_rate",
    "client_is_new",
    "client_days_since_last_deal",
    "account_tier",
    "total_activities",
    "days_since_last_activity",
    "engagement_score",
    "positive_activity_ratio",
    "stage_regression_count",
    "contract_revision_count",
]

# The feature table also carries these two, which the model does not use.
EXTRA_FEATURE_COLS = ["deal_value_raw", "deal_complexity_score"]

# Boosted-tree settings.
GBT_PARAMS = {
    "step_size": 0.05,
    "max_depth": 5,
    "subsampling_rate": 0.8,
    "feature_subset": "0.8",
    "max_rounds": 1000,
    "patience": 30,
    "seed": 42,
}

# Value given to a NULL feature before training, below every feature's range.
NULL_SENTINEL = -1.0e6

# Retrieval scorer settings.
NEIGHBOURS = 12
EMBED_DIM = 384
