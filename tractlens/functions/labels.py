"""Party classification expressions.

These turn the raw party columns of a deed into the labels every later step
groups by: the iBuyer label, the five-way party type and the named entity.
Each is a single JVM expression, so classification stays inside whole-stage
codegen and costs one projection however many rules there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tractlens.functions.text import trimmed

IBUYER = "iBuyer"
NON_IBUYER = "Non-iBuyer"

# (iBuyer label, coarse entity type) -> party type. Every other pair, including a
# null on either side, has no party type.
PARTY_TYPES = {
    ("Non-iBuyer", "Personal"): "Non-iBuyer (Personal)",
    ("Non-iBuyer", "Institutional"): "Non-iBuyer (Institutional)",
    ("Non-iBuyer", "Multiple"): "Non-iBuyer (Multiple)",
    ("Non-iBuyer", "Unknown"): "Non-iBuyer (Unknown Entity Type)",
    ("iBuyer", "Institutional"): "iBuyer",
}

# Named instant-offer buyers, single-family-rental firms and builders recognised
# by exact cleaned name, in rule order.
NAMED_IBUYERS = ("OPENDOOR", "OFFERPAD", "ZILLOW", "RIBBON")
NAMED_RENTAL_FIRMS = ("CERBERUS SFR HOLDINGS", "SFR JV PROPERTY", "PROGRESS RESIDENTIAL", "AMHERST")
NAMED_BUILDERS = (
    "D.R. HORTON",
    "NVR",
    "MATTAMY HOMES",
    "LENNAR CAROLINAS",
    "MERITAGE HOMES OF THE CAROLINAS",
    "PULTE HOME",
    "LGI HOMES-NC",
    "TRUE HOMES",
)
# Fallback entity class of each non-iBuyer party type.
FALLBACK_ENTITIES = {
    "Non-iBuyer (Institutional)": "OTHER INSTITUTIONAL",
    "Non-iBuyer (Personal)": "PERSONAL",
    "Non-iBuyer (Multiple)": "MULTIPLE",
    "Non-iBuyer (Unknown Entity Type)": "UNKNOWN ENTITY TYPE",
}

WHITE = "White"
BLACK = "Black/African American"


def flag_label(flag: str | Column) -> Column:
    """1 -> 'iBuyer', 0 -> 'Non-iBuyer', anything else -> null."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return F.when(c == 1, F.lit(IBUYER)).when(c == 0, F.lit(NON_IBUYER))


def party_type(flag: str | Column, coarse_type: str | Column) -> Column:
    """Five-way party type from the iBuyer flag and the coarse entity type (case-sensitive)."""
    label = flag_label(flag)
    kind = F.col(coarse_type) if isinstance(coarse_type, str) else coarse_type
    expr = None
    for (lab, typ), out in PARTY_TYPES.items():
        cond = (label == lab) & (kind == typ)
        expr = F.when(cond, F.lit(out)) if expr is None else expr.when(cond, F.lit(out))
    return expr


def _name_rule(expr: Column | None, name: Column, names: Sequence[str]) -> Column:
    cond = name.isin(*names)
    return F.when(cond, name) if expr is None else expr.when(cond, name)


def party_entity(name: str | Column, ptype: str | Column, sfr_flag: str | Column) -> Column:
    """Entity of one party by ordered rules; the first rule that applies wins.

    1. a named iBuyer; 2. any other iBuyer party type -> 'OTHER IBUYER';
    3. a named rental firm; 4. the rental flag -> 'OTHER SFR'; 5. a named builder;
    6. a fallback class by party type. Names match exactly, case kept.
    """
    n = F.col(name) if isinstance(name, str) else name
    t = F.col(ptype) if isinstance(ptype, str) else ptype
    s = F.col(sfr_flag) if isinstance(sfr_flag, str) else sfr_flag
    expr = _name_rule(None, n, NAMED_IBUYERS)
    expr = expr.when(t == IBUYER, F.lit("OTHER IBUYER"))
    expr = _name_rule(expr, n, NAMED_RENTAL_FIRMS)
    expr = expr.when(s == 1, F.lit("OTHER SFR"))
    expr = _name_rule(expr, n, NAMED_BUILDERS)
    for typ, out in FALLBACK_ENTITIES.items():
        expr = expr.when(t == typ, F.lit(out))
    return expr


def is_race(col: str | Column, race: str) -> Column:
    """True when the (trimmed) race equals ``race``; null or anything else is false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(trimmed(c) == race, F.lit(False))
