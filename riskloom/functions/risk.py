"""SQL expressions that convert log-odds to probabilities, alerts and risk bands."""

from riskloom.functions.sql import double_literal

# Novelty models, identified by their name prefix, output unbounded scores rather than probabilities.
IS_NOVELTY = "startswith(model, 'novelty_')"
PROBABILITY_FLOOR = 1e-12


def sigmoid(margin: str) -> str:
    """Return SQL that converts the log-odds ``margin`` to a probability."""
    return f"(1 / (1 + exp(-({margin}))))"


def log_odds(probability: str) -> str:
    """Return SQL for the log-odds of a probability, clipped to stay finite at 0 and 1."""
    clipped = f"least(greatest({probability}, {double_literal(PROBABILITY_FLOOR)}), {double_literal(1 - PROBABILITY_FLOOR)})"
    return f"ln({clipped} / (1 - {clipped}))"


def decision_columns(threshold: float, score: str = "risk_score") -> dict[str, str]:
    """Return SQL for ``is_alert`` and ``risk_band``: high if score >= threshold, medium if >= half of it, else low."""
    high = double_literal(threshold)
    medium = double_literal(threshold / 2)
    return {
        "is_alert": f"int({score} >= {high})",
        "risk_band": f"CASE WHEN {score} >= {high} THEN 'high' WHEN {score} >= {medium} THEN 'medium' ELSE 'low' END",
    }
