"""SQL expressions for exact, arbitrary-precision decimal sums and means.

Spark decimals are limited to 38 digits, and a single large value would make a sum of doubles inexact. Each number is
therefore split into 12-digit limbs, indexed by position (`place`). Limbs are summed per position with a regular
aggregation, so carry propagation and long division only run on a few totals per group. A typical price is one limb.
"""

from __future__ import annotations

from clickstrata.plans.barriers import let

_LIMB_DIGITS = 12
_BASE = f"{10**_LIMB_DIGITS}BD"
# Number of fractional digits in the limb at position 0.
_FRACTION_DIGITS = 6
# Lower positions are far below the smallest double. Without a bound, a value like 1e-999999999 would be fully expanded.
_LOWEST_PLACE = -40
_SINGLE_LIMB_PATTERN = rf"\A-?[0-9]{{1,{_LIMB_DIGITS - _FRACTION_DIGITS}}}(?:\.[0-9]{{1,{_FRACTION_DIGITS}}})?\z"


def split_into_limbs(number: str) -> str:
    """Split a finite numeric string, with an optional exponent, into limbs with a `place` and signed `digits`."""
    fraction = rf"regexp_extract({number}, r'\.([0-9]*)', 1)"
    exponent = f"if({number} RLIKE '[eE]', try_cast(regexp_extract({number}, '[eE](.*)', 1) AS int), 0)"
    shift = f"coalesce(bigint({exponent}), {-(2**31)}) - length({fraction}) + {_FRACTION_DIGITS}"
    digits = f"ltrim('0', regexp_replace({number}, '[eE].*|[^0-9]', '') || repeat('0', int(pmod(shift, {_LIMB_DIGITS}))))"
    unsigned = (
        f"bigint(reverse(substr(backward, step * {_LIMB_DIGITS} + 1, {_LIMB_DIGITS})))"
    )
    signed = f"if(startswith({number}, '-'), -1, 1) * {unsigned}"
    limb = f"named_struct('place', floor(shift / {_LIMB_DIGITS}) + step, 'digits', {signed})"
    limbs = f"transform(sequence(0, int((length(backward) - 1) DIV {_LIMB_DIGITS})), step -> {limb})"
    filtered_limbs = f"if(backward = '', array(), filter({limbs}, limb -> limb.place >= {_LOWEST_PLACE}))"
    general_case = let(
        "shift", shift, let("backward", f"reverse({digits})", filtered_limbs)
    )
    scaled = f"bigint(CAST({number} AS decimal({_LIMB_DIGITS},{_FRACTION_DIGITS})) * {10**_FRACTION_DIGITS})"
    return f"if({number} RLIKE r'{_SINGLE_LIMB_PATTERN}', array(named_struct('place', 0L, 'digits', {scaled})), {general_case})"


def _propagate_carries(totals: str, sign: int) -> str:
    """Return the `limbs` of sum * `sign`, from the highest position down to 0. `carry` is negative if the product is."""
    positions = f"sequence(least(array_min(map_keys({totals})), 0), greatest(array_max(map_keys({totals})), 0) + 3)"
    next_state = f"""named_struct(
        'carry', CAST((total - pmod(total, {_BASE})) / {_BASE} AS decimal(38,0)),
        'limbs', if(place < 0, was.limbs, array(bigint(pmod(total, {_BASE}))) || was.limbs))"""
    total = f"was.carry + {'-' if sign < 0 else ''}coalesce(try_element_at({totals}, place), 0)"
    initial_state = (
        "CAST(struct(0, array()) AS struct<carry decimal(38,0), limbs array<bigint>>)"
    )
    return f"aggregate({positions}, {initial_state}, (was, place) -> {let('total', total, next_state)})"


def rounded_quotient(totals: str, divisor: str = "1") -> str:
    """Divide a sum, given as a map of position to limb total, by a count. Round half-up to cents and cast to double."""
    is_negative = "plus.carry < 0"
    magnitude = f"if({is_negative}, {_propagate_carries(totals, -1)}, plus).limbs"
    next_state = f"""named_struct(
        'rest', bigint(dividend % {divisor}),
        'digits', was.digits || lpad(string(dividend DIV {divisor}), {_LIMB_DIGITS}, '0'))"""
    initial_state = f"CAST(struct(0, if({is_negative}, '-', '')) AS struct<rest bigint, digits string>)"
    long_division = f"aggregate({magnitude}, {initial_state}, (was, limb) -> {let('dividend', f'was.rest * {_BASE} + limb', next_state)})"
    rounded = "coalesce(double(try_cast(quotient AS decimal(38,2))), double(quotient))"
    general_case = let("plus", _propagate_carries(totals, 1), f"{long_division}.digits")
    single_limb_case = f"if(size({totals}) = 1, string(try_cast({totals}[0] AS bigint) DIV {divisor}), NULL)"
    quotient = f"if(size({totals}) = 0, '0', coalesce({single_limb_case}, {general_case})) || 'e-{_FRACTION_DIGITS}'"
    return let("quotient", quotient, rounded)
