"""Fragments for writing the reference SQL (DuckDB dialect) of the jobs."""

# Unicode White_Space and U+001C..U+001F, in RE2 syntax.
WS_RE2 = r"[\s\p{Z}\x0b\x1c-\x1f\x85]+"


def ws(col: str) -> str:
    """Strip every whitespace character."""
    return f"regexp_replace({col}, '{WS_RE2}', '', 'g')"


def month(col: str) -> str:
    """Stripped ``YYYY-MM`` text as the month's first day."""
    return f"cast(strptime({ws(col)}, '%Y-%m') as date)"


def dec(col: str) -> str:
    """Stripped decimal text as a double, else null."""
    s = ws(col)
    return f"(case when regexp_full_match({s}, '[+-]?[0-9]+(\\.[0-9]+)?') then cast({s} as double) end)"


LABELS = "(select row_id, max(label) as label from profile_flags group by row_id)"

LABELLED = f"(select p.*, l.label from acct_profile p left join {LABELS} l using (row_id))"
