"""Business rules of the merchant, as column expressions with parameters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.functions._col import ColumnOrName, as_col
from furrow.functions.predicates import contains_text, first_match, in_list

# The 51 US capital cities (50 state capitals and Washington), lower-case,
# as an order's ship-to city must read to count as Metropolitan.
CAPITAL_CITIES: tuple[str, ...] = (
    "albany", "annapolis", "atlanta", "augusta", "austin", "baton rouge",
    "bismarck", "boise", "boston", "carson city", "charleston", "cheyenne",
    "columbia", "columbus", "concord", "denver", "des moines", "dover",
    "frankfort", "harrisburg", "hartford", "helena", "honolulu", "indianapolis",
    "jackson", "jefferson city", "juneau", "lansing", "lincoln", "little rock",
    "madison", "montgomery", "montpelier", "nashville", "oklahoma city",
    "olympia", "phoenix", "pierre", "providence", "raleigh", "richmond",
    "sacramento", "salem", "salt lake city", "santa fe", "springfield",
    "st paul", "tallahassee", "topeka", "trenton", "washington",
)

# Lifetime-value tiers: (lower bound in dollars, label), highest first; a
# value below every bound, or NULL, gets BASE_TIER.
VALUE_TIERS: tuple[tuple[int, str], ...] = (
    (3_000_000, "Platinum ($3M+)"),
    (2_000_000, "Gold ($2M - $3M)"),
    (1_000_000, "Silver ($1M - $2M)"),
)
BASE_TIER = "Bronze (<$1M)"

METROPOLITAN = "Metropolitan"
REGIONAL = "Regional"


def effective_customer_type(kind: ColumnOrName, status: ColumnOrName) -> Column:
    """Affiliates are always 'regular'; everyone else keeps their status.

    An affiliate is any kind whose lower-cased text contains 'affiliate'
    (so 'non-affiliate' counts too). A NULL kind keeps the status as given.
    """
    return F.when(contains_text(kind, "affiliate"), F.lit("regular")).otherwise(as_col(status))


def classify_order(city: ColumnOrName, capitals: Iterable[str] = CAPITAL_CITIES) -> Column:
    """'Metropolitan' if the lower-cased ship-to city is a capital, else 'Regional'.

    The state is not consulted; a NULL city (no valid address) is Regional.
    """
    return F.when(in_list(city, capitals), F.lit(METROPOLITAN)).otherwise(F.lit(REGIONAL))


def coupon_amount(customer_type: ColumnOrName, order_type: ColumnOrName, amount: int = 5) -> Column:
    """``amount`` for a Metropolitan order of a customer whose type lower-cased
    is exactly 'vip', else 0."""
    is_vip = F.coalesce(F.lower(as_col(customer_type)) == "vip", F.lit(False))
    is_metro = F.coalesce(as_col(order_type) == METROPOLITAN, F.lit(False))
    return F.when(is_vip & is_metro, F.lit(amount).cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def value_tier(
    value: ColumnOrName,
    tiers: Sequence[tuple[int, str]] = VALUE_TIERS,
    base: str = BASE_TIER,
) -> Column:
    """Label of the highest tier whose bound the value reaches; NULL gets ``base``."""
    v = as_col(value)
    return first_match([(v >= bound, F.lit(label)) for bound, label in tiers], base)
