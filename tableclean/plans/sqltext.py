"""Building blocks for the plain-SQL statements of what each job returns.

Several jobs carry a second, independent statement of their result written
in portable SQL over the raw tables (registered as views under their table
names).  The tests run those statements on an embedded SQL engine and compare
them with the Spark jobs.  These helpers produce the SQL fragments the
statements share.
"""

from __future__ import annotations

# Whitespace as Python's str.isspace sees it, spelled out for regex engines
# whose \\s is ASCII-only.
SQL_SPACE = (r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
             r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{SQL_SPACE}+|{SQL_SPACE}+$', '', 'g')"


def title_sql(x: str) -> str:
    """Strip and title-case: runs of letters get an upper-case first letter."""
    return ("array_to_string(list_transform(regexp_extract_all("
            f"{strip_sql(x)}, '\\pL+|\\PL+'), lambda w: upper(w[1]) || lower(w[2:])), '')")


def phone_sql(x: str) -> str:
    """234 plus ten digits, or null (see tableclean.functions.phone)."""
    s1 = (f"regexp_replace(regexp_replace(regexp_replace({x}, "
          f"'[\\s\\x{{0b}}\\x{{1c}}-\\x{{1f}}\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}"
          f"\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}\\-().]', '', 'g'), '^\\+', ''), '^00', '')")
    s2 = f"(CASE WHEN starts_with({s1}, '0') THEN '234' || ({s1})[2:] ELSE {s1} END)"
    s3 = f"(CASE WHEN starts_with({s2}, '234') THEN {s2} ELSE '234' || {s2} END)"
    return f"(CASE WHEN regexp_full_match({s3}, '234[0-9]{{10}}') THEN {s3} END)"


def date_sql(x: str, fmt: str) -> str:
    shapes = {"%Y-%m-%d": "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}",
              "%m/%d/%Y": "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",
              "%d/%m/%Y": "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"}
    return (f"(CASE WHEN regexp_full_match({x}, '{shapes[fmt]}') "
            f"THEN CAST(try_strptime({x}, '{fmt}') AS DATE) END)")


def column_date_sql(x: str, first: str) -> str:
    """Parse ``x`` with the first format that parses ``first``; else any format."""
    fmts = ["%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y"]
    p = [date_sql(x, f) for f in fmts]
    q = [date_sql(first, f) for f in fmts]
    return (f"(CASE WHEN {q[0]} IS NOT NULL THEN {p[0]} WHEN {q[1]} IS NOT NULL THEN {p[1]} "
            f"WHEN {q[2]} IS NOT NULL THEN {p[2]} ELSE coalesce({p[0]}, {p[1]}, {p[2]}) END)")
