"""DuckDB SQL fragments used to write reference queries for the jobs.

Each job module states, next to its Spark code, a DuckDB query over the same
tables that returns the same result. The tests run both and compare. These
helpers spell out the shared rules once: number and time parsing and the
JVM-style text of a double.
"""

from __future__ import annotations

# White space as Java's \s sees it.
WS = r"[ \t\n\x0B\f\r]"
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DAY_FIRST_RE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]$"


def strip_ws(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def finite_decimal(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({expr}, '{DECIMAL_RE}') AND isfinite(TRY_CAST({expr} AS DOUBLE)) "
        f"THEN TRY_CAST({expr} AS DOUBLE) END)"
    )


def clean_amount(expr: str) -> str:
    return finite_decimal(strip_ws(f"replace({expr}, ',', '')"))


def strict_amount(expr: str) -> str:
    return finite_decimal(strip_ws(expr))


def day_first(expr: str) -> str:
    t = strip_ws(expr)
    return f"(CASE WHEN regexp_matches({t}, '{DAY_FIRST_RE}') THEN try_strptime({t}, '%d-%m-%Y %H:%M') END)"


def java_double(expr: str) -> str:
    """The JVM's text for a double: plain between 1e-3 and 1e7, else ``d.dddE±n``."""
    s = f"CAST(abs({expr}) AS VARCHAR)"
    sign = f"(CASE WHEN {expr} < 0 THEN '-' ELSE '' END)"
    # Scientific form from DuckDB's shortest text, plain or with an exponent.
    int_part = f"split_part({s}, '.', 1)"
    frac_part = f"split_part({s}, '.', 2)"
    digits = f"rtrim(ltrim({int_part} || {frac_part}, '0'), '0')"
    plain_exp = (
        f"(CASE WHEN ltrim({int_part}, '0') <> '' THEN length(ltrim({int_part}, '0')) - 1 "
        f"ELSE -(length({frac_part}) - length(ltrim({frac_part}, '0')) + 1) END)"
    )
    mant = f"split_part({s}, 'e', 1)"
    sci_from_e = (
        f"(CASE WHEN contains({mant}, '.') THEN {mant} ELSE {mant} || '.0' END) || 'E' || "
        f"CAST(CAST(split_part({s}, 'e', 2) AS INTEGER) AS VARCHAR)"
    )
    sci_from_plain = (
        f"substr({digits}, 1, 1) || '.' || (CASE WHEN length({digits}) > 1 THEN substr({digits}, 2) ELSE '0' END) "
        f"|| 'E' || CAST({plain_exp} AS VARCHAR)"
    )
    sci = f"(CASE WHEN contains({s}, 'e') THEN {sci_from_e} ELSE {sci_from_plain} END)"
    return (
        f"(CASE WHEN abs({expr}) >= 1e7 OR ({expr} <> 0 AND abs({expr}) < 1e-3) "
        f"THEN {sign} || {sci} ELSE CAST({expr} AS VARCHAR) END)"
    )


def labels(zflag: str, hflag: str) -> str:
    return (
        f"list_filter([CASE WHEN {zflag} THEN 'Z-Score Anomaly' END, "
        f"CASE WHEN {hflag} THEN 'High Amount' END], lambda x: x IS NOT NULL)"
    )


def reason(amount: str, z_text: str, zflag: str, hflag: str) -> str:
    a = java_double(amount)
    return (
        f"concat_ws('; ', CASE WHEN {zflag} THEN 'Transaction amount ' || {a} || ' (z-score: ' || {z_text} || ') is unusual.' END, "
        f"CASE WHEN {hflag} THEN 'Transaction amount ' || {a} || ' exceeds threshold.' END)"
    )


def absolute_z_text(z: str) -> str:
    return f"format('{{:,.2f}}', abs({z}))"


def signed_z_text(z: str) -> str:
    return f"printf('%.2f', {z})"
