"""Column expressions: pure ``Column -> Column`` builders on Spark built-ins."""

from furrow.functions.text import (
    collapse_spaces,
    house_number,
    match_key,
    normalize_title,
    normalize_upper,
    scrub_place_name,
    street_name,
    title_case,
)
from furrow.functions.temporal import days_between, month_key, calendar_date
from furrow.functions.money import line_amount, round_half_up, to_price, mean_half_up
from furrow.functions.predicates import (
    any_missing,
    contains_text,
    first_match,
    has_illegal_chars,
    in_list,
    out_of_order,
)
from furrow.functions.rules import (
    CAPITAL_CITIES,
    VALUE_TIERS,
    classify_order,
    coupon_amount,
    effective_customer_type,
    value_tier,
)

__all__ = [
    "collapse_spaces",
    "house_number",
    "match_key",
    "normalize_title",
    "normalize_upper",
    "scrub_place_name",
    "street_name",
    "title_case",
    "days_between",
    "month_key",
    "calendar_date",
    "line_amount",
    "round_half_up",
    "to_price",
    "mean_half_up",
    "any_missing",
    "contains_text",
    "first_match",
    "has_illegal_chars",
    "in_list",
    "out_of_order",
    "CAPITAL_CITIES",
    "VALUE_TIERS",
    "classify_order",
    "coupon_amount",
    "effective_customer_type",
    "value_tier",
]
