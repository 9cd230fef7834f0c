"""Order-independent summation of monetary amounts.

Amounts are summed as micros (millionths) stored in doubles. Integer sums are exact up to 2**53, about
nine billion currency units, so differences of running sums are exact and equal costs compare equal.
Beyond that, or for amounts finer than one micro, this falls back to ordinary floating point: unlike a
decimal type, it never overflows or truncates digits.
"""


def to_micros(amount: str) -> str:
    """Return SQL that converts an amount to micros, removing floating-point representation error."""
    scaled = f"(({amount}) * 1e6)"
    return f"if(abs({scaled} - rint({scaled})) <= 1e-14 * abs({scaled}), rint({scaled}), {scaled})"


def from_micros(micros: str) -> str:
    """Return SQL that converts micros back to currency units."""
    return f"(({micros}) / 1e6)"


def sum_amounts(amount: str) -> str:
    """Return a SQL aggregate that sums amounts in micros and converts the total back to currency units."""
    return from_micros(f"sum({to_micros(amount)})")
