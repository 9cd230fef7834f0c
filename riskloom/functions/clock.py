"""Time-of-day features derived from ``time_s``, the seconds elapsed since an arbitrary midnight."""

HOUR = 3600
DAY = 86400
LAST_NIGHT_HOUR = 5

_SECOND_OF_DAY = f"pmod(time_s, {DAY})"
_ANGLE = f"2 * pi() * {_SECOND_OF_DAY} / {DAY}"

HOUR_OF_DAY = f"int(floor({_SECOND_OF_DAY} / {HOUR}))"
CLOCK_FEATURES = {
    "hour_of_day": HOUR_OF_DAY,
    "hour_sin": f"sin({_ANGLE})",
    "hour_cos": f"cos({_ANGLE})",
    "is_night": f"int({HOUR_OF_DAY} <= {LAST_NIGHT_HOUR})",
}
