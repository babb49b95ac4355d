"""Study fingerprint: a deterministic key made from a record's identifying text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"
# Text written for a missing key part (what pandas prints for a missing value).
MISSING_PART = "nan"


def study_key(
    brief_title: Column | str = "brief_title",
    full_title: Column | str = "full_title",
    organization: Column | str | None = "organization_full_name",
    start_date: Column | str = "start_date",
    width: int = 16,
) -> Column:
    """First ``width`` hex digits of the MD5 of ``title|full title|organisation|date``.

    Parts are the raw (untrimmed) values; a null part is written as ``nan``.
    ``organization=None`` leaves the organisation slot empty, as the first
    generation of the loader did, so studies of different sponsors with equal
    titles and dates share a key.
    """

    def part(c):
        c = F.col(c) if isinstance(c, str) else c
        return F.coalesce(c, F.lit(MISSING_PART))

    org = F.lit("") if organization is None else part(organization)
    text = F.concat_ws(KEY_SEPARATOR, part(brief_title), part(full_title), org, part(start_date))
    return F.substring(F.md5(text), 1, width)
