"""Classification of free-text fee names."""

from collections.abc import Sequence
from typing import NamedTuple

from staymart.functions.sql import literal, is_in


class FeeRule(NamedTuple):
    """Assigns ``category`` to a name that contains ``fragment`` when lowercased, or is exactly one of ``aliases``."""

    category: str
    fragment: str
    aliases: tuple[str, ...] = ()


# Fee categories in order of precedence, with the English and Arabic names that channels use for them.
FEE_RULES = (
    FeeRule("CLEANING", "clean", ("Housekeeping fee", "رسوم التنظيف", "رسوم تنظيف")),
    FeeRule("AIRBNB_SERVICE", "airbnb host service"),
    FeeRule("SERVICE", "serv", ("رسوم الخدمة",)),
    FeeRule("PET", "pet"),
    FeeRule("MANAGEMENT", "management"),
)


def fee_category(name: str, rules: Sequence[FeeRule] = FEE_RULES) -> str:
    """Return the category of the first matching rule, or OTHER. Fragments also match inside words."""
    branches = " ".join(
        f"WHEN contains(lower({name}), {literal(rule.fragment)}) OR {is_in(name, rule.aliases)}"
        f" THEN {literal(rule.category)}"
        for rule in rules
    )
    return f"CASE {branches} ELSE 'OTHER' END"
