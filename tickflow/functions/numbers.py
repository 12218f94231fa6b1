"""Reading prices and quantities from feed text the way C ``strtod`` does.

Exchange frames carry prices and quantities as JSON strings.  The producer
reads them with a prefix parser: leading white space is skipped, then the
longest prefix that forms a number is taken and the rest of the text is
ignored.  Accepted forms are a decimal number (sign, digits, point,
exponent), a ``0x`` hexadecimal number with optional fraction and binary
exponent, ``inf``, ``infinity`` and ``nan`` in any case.  No prefix, or a
finite text whose value overflows a double, is a parse failure (null).

All of it is regular expressions and casts, so it runs in the JVM.  The
work is staged: one projection extracts the prefix pieces, the next turns
them into a double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickflow.functions.json_values import q

# Prefix grammar, tried in this order at the first non-space character.
_HEX = r"^\s*([+-]?)0[xX]([0-9a-fA-F]*)(?:\.([0-9a-fA-F]*))?(?:[pP]([+-]?\d+))?"
_SPECIAL = r"^\s*([+-]?)((?i:infinity|inf|nan))"
_DECIMAL = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"

_INF = "CAST('Infinity' AS DOUBLE)"


def with_number_prefix(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add double column ``out`` read from the numeric prefix of column ``text``.

    Null when there is no prefix; ``inf``/``nan`` texts give infinities and
    NaN; a finite-looking text that overflows a double (``1e999``) gives null.
    """
    t = q(text)
    p = f"__{out}"
    hsign, hwhole, hfrac, hexp = (f"{p}_{s}" for s in ("hsign", "hwhole", "hfrac", "hexp"))
    ssign, sword, dec, fin = (f"{p}_{s}" for s in ("ssign", "sword", "dec", "finite"))
    staged = df.selectExpr(
        "*",
        f"regexp_extract({t}, r'{_HEX}', 1) AS {hsign}",
        f"regexp_extract({t}, r'{_HEX}', 2) AS {hwhole}",
        f"regexp_extract({t}, r'{_HEX}', 3) AS {hfrac}",
        f"regexp_extract({t}, r'{_HEX}', 4) AS {hexp}",
        f"regexp_extract({t}, r'{_SPECIAL}', 1) AS {ssign}",
        f"lower(regexp_extract({t}, r'{_SPECIAL}', 2)) AS {sword}",
        f"regexp_extract({t}, r'{_DECIMAL}', 1) AS {dec}",
    )
    # The first 15 significant digits hold more bits than a double.  A 16th
    # digit of 0 or 1 says whether anything follows, which decides rounding.
    digits = f"regexp_replace(concat({hwhole}, {hfrac}), '^0+', '')"
    lead = (
        f"CASE WHEN length({digits}) > 15 THEN concat(substring({digits}, 1, 15), "
        f"CASE WHEN rtrim('0', substring({digits}, 16)) = '' THEN '0' ELSE '1' END) ELSE {digits} END"
    )
    exp_v = f"CASE WHEN {hexp} = '' THEN 0.0D ELSE CAST({hexp} AS DOUBLE) END"
    scale = f"({exp_v} + 4 * greatest(length({digits}) - 16, 0) - 4 * length({hfrac}))"
    # Two factors, so that neither leaves the range of a double on its own.
    half = f"floor(greatest(least({scale}, 9999.0D), -9999.0D) / 2)"
    rest = f"(greatest(least({scale}, 9999.0D), -9999.0D) - {half})"
    hex_mag = (
        f"CASE WHEN {digits} = '' THEN 0.0D ELSE "
        f"CAST(conv({lead}, 16, 10) AS DOUBLE) * power(2.0D, {half}) * power(2.0D, {rest}) END"
    )
    hex_v = f"CASE WHEN {hsign} = '-' THEN -({hex_mag}) ELSE {hex_mag} END"
    finite = (
        f"CASE WHEN {hwhole} != '' OR {hfrac} != '' THEN {hex_v} "
        f"WHEN {sword} != '' THEN CAST(NULL AS DOUBLE) "
        f"WHEN {dec} != '' THEN try_cast({dec} AS DOUBLE) END"
    )
    staged = staged.selectExpr("*", f"{finite} AS {fin}")
    special = (
        f"CASE WHEN {sword} = 'nan' THEN CAST('NaN' AS DOUBLE) "
        f"WHEN {ssign} = '-' THEN -{_INF} ELSE {_INF} END"
    )
    value = (
        f"CASE WHEN {t} IS NOT NULL THEN CASE WHEN {sword} != '' THEN {special} "
        f"WHEN abs({fin}) != {_INF} THEN {fin} END END"
    )
    return staged.selectExpr(*[q(c) for c in df.columns], f"{value} AS {q(out)}")
