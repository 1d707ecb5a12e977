"""SQL expressions for deterministic decimal and fixed-point arithmetic on published metrics.

Floating-point sums depend on the order of their terms, and therefore on partitioning. Raw values, which may have any
precision, are summed as high-precision decimals and rounded once at the end. Values already rounded to
``DECIMAL_PLACES`` are summed as integers scaled by ``SCALE_FACTOR``, which is equally exact and much faster.
Ties round away from zero.

Spark deserializes and reserializes a high-precision decimal sum for every row in its group, even rows that add nothing.
Sums over all events are therefore split into three integer limbs, each covering eight decimal places.
"""

DECIMAL_PLACES = 4
SCALE_FACTOR = 10**DECIMAL_PLACES

# Holds all 17 significant digits of any double from 1e-7 up, and sums of up to 1e13.
EXACT_DECIMAL_TYPE = "DECIMAL(37, 24)"

_LIMB_BASE = 10**8


def to_decimal(value: str) -> str:
    """Cast a number to a high-precision decimal, preserving its digits as written."""
    return f"CAST({value} AS {EXACT_DECIMAL_TYPE})"


def from_decimal(decimal: str) -> str:
    """Cast a decimal to a double, replacing null (an empty sum) with 0."""
    return f"coalesce(double({decimal}), 0)"


def round_decimal(decimal: str, digits: int) -> str:
    """Round a decimal to ``digits`` decimal places and cast it to a double."""
    return f"double(round({decimal}, {digits}))"


def limb_sums(name: str, value: str) -> dict[str, str]:
    """Build three named aggregates that together hold the sum of ``to_decimal(value)``, for totals up to 4e10.

    Limb sums can be re-aggregated. Only values with over eight decimal places or a magnitude above 1e6 use decimals.
    """
    scaled = f"rint({value} * {_LIMB_BASE})"
    decimal = to_decimal(value)
    needs_decimal = f"abs({value}) > 1e6 OR {scaled} / {_LIMB_BASE} != {value}"
    return {
        f"{name}_high": f"sum(IF({needs_decimal}, bigint(({decimal} - {decimal} % 1e-8BD) * {_LIMB_BASE}), bigint({scaled})))",
        f"{name}_middle": f"sum(IF({needs_decimal}, {decimal} % 1e-8BD DIV 1e-16BD, 0))",
        f"{name}_low": f"sum(IF({needs_decimal}, {decimal} % 1e-16BD DIV 1e-24BD, 0))",
    }


def from_limbs(name: str) -> str:
    """Combine the ``limb_sums`` columns for ``name`` into a decimal. An empty sum yields null."""
    terms = (
        f"{name}_high * 1e-8BD",
        f"({name}_middle + {name}_low DIV {_LIMB_BASE}) * 1e-16BD",
        f"CAST({name}_low % {_LIMB_BASE} AS DECIMAL(8, 0)) * 1e-24BD",
    )
    return "(" + " + ".join(f"CAST({term} AS DECIMAL(36, 24))" for term in terms) + ")"


def round_limbs(name: str, taken_from: str | None = None) -> str:
    """Round the ``limb_sums`` total for ``name``, or the integer ``taken_from`` minus it, to ``DECIMAL_PLACES``.

    The total is counted in half-steps of the high limb. A nonzero remainder counts as one half-step (a sticky bit),
    which rounds the same way as the exact remainder. The result is a double.
    """
    middle = f"({name}_middle + {name}_low DIV {_LIMB_BASE})"
    remainder = f"{middle} % {_LIMB_BASE} * {_LIMB_BASE} + {name}_low % {_LIMB_BASE}"
    half_steps = (
        f"(2 * ({name}_high + {middle} DIV {_LIMB_BASE}) + bigint(sign({remainder})))"
    )
    if taken_from:
        half_steps = f"({2 * _LIMB_BASE}L * {taken_from} - {half_steps})"
    half_unit = _LIMB_BASE // SCALE_FACTOR
    return f"({half_steps} DIV {half_unit} - {half_steps} DIV {2 * half_unit}) / {SCALE_FACTOR}"


def to_fixed_point(value: str) -> str:
    """Convert a value already rounded to ``DECIMAL_PLACES`` to a fixed-point integer."""
    return f"bigint(rint(({value}) * {SCALE_FACTOR}))"


def from_fixed_point(scaled_value: str) -> str:
    """Convert a fixed-point integer to a double, replacing null (an empty sum) with 0."""
    return f"coalesce(({scaled_value}) / {SCALE_FACTOR}, 0)"


def round_fixed_point(scaled_value: str, digits: int) -> str:
    """Convert a fixed-point integer to a double rounded to ``digits`` decimal places."""
    return f"{_round_to_integer(f'({scaled_value}) / 1e{DECIMAL_PLACES - digits}')} / 1e{digits}"


def rounded_ratio(numerator: str, denominator: str, digits: int) -> str:
    """Divide two integers and round to ``digits`` decimal places. A zero denominator yields null.

    Scaling before the division keeps rounding ties exact.
    """
    return f"{_round_to_integer(f'try_divide(1e{digits} * {numerator}, {denominator})')} / 1e{digits}"


def percentage(successes: str, attempts: str) -> str:
    """Compute a success percentage to one decimal place. Zero attempts yield null."""
    return rounded_ratio(f"100 * {successes}", attempts, 1)


def _round_to_integer(value: str) -> str:
    """Round to the nearest integer with two truncating casts, since ``round`` allocates a BigDecimal per row."""
    return f"(bigint(2 * ({value})) - bigint({value}))"
