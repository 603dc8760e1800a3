"""Column-level functions: every one returns a Spark ``Column`` built from built-in expressions."""

from adlake.functions.parse import (
    budget_violation,
    money_cents,
    parse_budget,
    parse_click_flag,
    parse_dotted_date,
    parse_timestamp,
)

__all__ = [
    "budget_violation",
    "money_cents",
    "parse_budget",
    "parse_click_flag",
    "parse_dotted_date",
    "parse_timestamp",
]
