"""Job-role matching on vacancy titles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title keywords per role: a vacancy matches a role when its upper-cased title
# contains one of the role's keywords as a substring.
ROLE_KEYWORDS: dict[str, tuple[str, ...]] = {
    "developer": ("ПРОГРАММИСТ", "DEVELOPER", "PROGRAMMER"),
    "designer": ("ДИЗАЙНЕР", "DESIGNER"),
    "administrator": ("АДМИНИСТРАТОР", "ADMINISTRATOR"),
}

DEVELOPER_KEYWORDS = ROLE_KEYWORDS["developer"]
DESIGNER_KEYWORDS = ROLE_KEYWORDS["designer"]
ADMINISTRATOR_KEYWORDS = ROLE_KEYWORDS["administrator"]


def title_matches(name: Column, keywords: Sequence[str]) -> Column:
    """TRUE when the title, upper-cased by Unicode rules, contains any keyword; FALSE for NULL."""
    upper = F.upper(name)
    cond = F.lit(False)
    for keyword in keywords:
        cond = cond | upper.contains(keyword.upper())
    return F.coalesce(cond, F.lit(False))


def matched_roles(name: Column, roles: Mapping[str, Sequence[str]] = ROLE_KEYWORDS) -> Column:
    """ARRAY<STRING> of the roles whose keywords the title matches, each at most once."""
    upper = F.upper(name)
    tagged = []
    for role, keywords in roles.items():
        cond = F.lit(False)
        for keyword in keywords:
            cond = cond | upper.contains(keyword.upper())
        tagged.append(F.when(F.coalesce(cond, F.lit(False)), F.lit(role)))
    return F.filter(F.array(*tagged), lambda r: r.isNotNull())
