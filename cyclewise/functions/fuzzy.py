"""Fuzzy maintenance-risk grading as Spark Column expressions.

Two inputs, predicted remaining life (cycles) and prediction uncertainty
(0-1), are fuzzified with triangular terms, nine rules map them to a risk
term and a maintenance-action term, and each output is defuzzified with a
centroid (Mamdani min-max inference). Everything is built from built-in
functions, so it stays in the JVM; the centroid uses ``transform`` and
``aggregate`` over the knots of the piecewise-linear output curve.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_UNCERTAINTY = 0.2

# Input terms as (left, peak, right) triangles.
RUL_TERMS = {"low": (0.0, 0.0, 100.0), "medium": (50.0, 125.0, 200.0), "high": (150.0, 300.0, 300.0)}
UNCERTAINTY_TERMS = {"low": (0.0, 0.0, 0.3), "medium": (0.2, 0.5, 0.8), "high": (0.7, 1.0, 1.0)}
RUL_RANGE = (0.0, 300.0)
UNCERTAINTY_RANGE = (0.0, 1.0)

# Output terms on 0-100, lower is worse.
RISK_TERMS = {
    "critical": (0.0, 0.0, 25.0),
    "high": (15.0, 40.0, 60.0),
    "medium": (40.0, 60.0, 80.0),
    "low": (70.0, 100.0, 100.0),
}
ACTION_TERMS = {
    "immediate": (0.0, 0.0, 20.0),
    "schedule_soon": (10.0, 35.0, 55.0),
    "plan_next": (45.0, 70.0, 90.0),
    "monitor": (80.0, 100.0, 100.0),
}

# Rules: (RUL term, uncertainty term) -> (risk term, action term).
RULES = [
    ("low", "low", "critical", "immediate"),
    ("low", "medium", "critical", "immediate"),
    ("low", "high", "high", "schedule_soon"),
    ("medium", "low", "medium", "plan_next"),
    ("medium", "medium", "medium", "plan_next"),
    ("medium", "high", "high", "schedule_soon"),
    ("high", "low", "low", "monitor"),
    ("high", "medium", "medium", "plan_next"),
    ("high", "high", "medium", "plan_next"),
]

# Risk-score bands (upper bounds) with their risk and action labels.
LABEL_BANDS = [(25.0, "CRITICAL", "IMMEDIATE"), (45.0, "HIGH", "SCHEDULE_SOON"), (70.0, "MEDIUM", "PLAN_NEXT")]
TOP_LABEL = ("LOW", "MONITOR")

RECOMMENDATIONS = {
    "CRITICAL": "Stop the engine and service it now; failure is imminent.",
    "HIGH": "Schedule maintenance within the next 24 to 48 hours.",
    "MEDIUM": "Service the engine at the next planned maintenance stop.",
    "LOW": "Keep the engine running and continue routine monitoring.",
}

# Display rank of a risk label; higher is worse.
RISK_SCORES = {"LOW": 20, "MEDIUM": 50, "HIGH": 75, "CRITICAL": 95}

# Crisp fallback bands: (RUL upper bound, risk, action, risk score, action score).
THRESHOLD_BANDS = [
    (50.0, "CRITICAL", "IMMEDIATE", 90.0, 10.0),
    (100.0, "HIGH", "SCHEDULE_SOON", 60.0, 40.0),
    (180.0, "MEDIUM", "PLAN_NEXT", 40.0, 65.0),
]
THRESHOLD_TOP = ("LOW", "MONITOR", 15.0, None)


def _lit(v: float) -> Column:
    return F.lit(float(v))


def tri(x: Column, a: float, b: float, c: float) -> Column:
    """Triangular degree: 1 at b, linear on [a, b] and [b, c], 0 outside [a, c].

    A side with a == b or b == c is vertical. NULL x gives NULL.
    """
    rise = _lit(1.0) if a == b else (x - _lit(a)) / _lit(b - a)
    fall = _lit(1.0) if b == c else (_lit(c) - x) / _lit(c - b)
    deg = F.greatest(_lit(0.0), F.least(rise, fall))
    return F.when(x.isNotNull(), deg)


def clamp(x: Column, lo: float, hi: float) -> Column:
    return F.when(x.isNotNull(), F.greatest(_lit(lo), F.least(_lit(hi), x)))


def rul_input(rul: Column) -> Column:
    """Predicted RUL as the classifier reads it: NaN as 0, clamped to 0-300."""
    return clamp(F.nanvl(rul, _lit(0.0)), *RUL_RANGE)


def uncertainty_default(unc: Column) -> Column:
    """Uncertainty with the scorer default for NULL or NaN."""
    return F.coalesce(F.nanvl(unc, F.lit(None).cast("double")), _lit(DEFAULT_UNCERTAINTY))


def uncertainty_input(unc: Column) -> Column:
    return clamp(uncertainty_default(unc), *UNCERTAINTY_RANGE)


def memberships(rul: Column, unc: Column) -> dict[str, Column]:
    """The six input degrees, keyed ``rul_low`` .. ``unc_high``."""
    r = rul_input(rul)
    u = uncertainty_input(unc)
    out = {f"rul_{k}": tri(r, *v) for k, v in RUL_TERMS.items()}
    out.update({f"unc_{k}": tri(u, *v) for k, v in UNCERTAINTY_TERMS.items()})
    return out


def activations(degrees: dict[str, Column]) -> dict[str, Column]:
    """Fire the rules; a term's activation is the max of its rules' strengths.

    Keys are ``risk_<term>`` and ``action_<term>``. A rule's strength is the
    min of its two degrees. All are NULL when the RUL degrees are NULL.
    """
    fired: dict[str, list[Column]] = {f"risk_{t}": [] for t in RISK_TERMS}
    fired.update({f"action_{t}": [] for t in ACTION_TERMS})
    for r_term, u_term, risk, action in RULES:
        strength = F.least(degrees[f"rul_{r_term}"], degrees[f"unc_{u_term}"])
        fired[f"risk_{risk}"].append(strength)
        fired[f"action_{action}"].append(strength)
    guard = degrees["rul_low"].isNotNull()
    out = {}
    for name, parts in fired.items():
        act = parts[0] if len(parts) == 1 else F.greatest(*parts)
        out[name] = F.when(guard, F.coalesce(act, _lit(0.0)) if parts else _lit(0.0))
    return out


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a let binding).

    The optimizer may copy an expression into every place that reads it, for
    instance when it pushes a filter below a projection. Wrapping a costly
    value in a one-element ``transform`` keeps it computed once per row.
    """
    return F.transform(F.array(value), body).getItem(0)


def bends(terms: dict[str, tuple], acts: list[Column]) -> list[Column]:
    """Where the clipped curve of ``centroid`` may change its slope, between integers the two around that place.

    These are the corners of the triangles, their clipping points, and where
    one term takes over from the term before.
    """
    points = [_lit(v) for v in sorted({v for triangle in terms.values() for v in triangle})]
    clipped = list(zip(terms.values(), acts))
    for (a, b, c), h in clipped:
        points += [_lit(a) + h * _lit(b - a), _lit(c) - h * _lit(c - b)]
    for ((_, b, c), h), ((left, peak, _), following) in zip(clipped, clipped[1:]):
        fall, rise = c - b, peak - left
        cross = _lit((c * rise + left * fall) / (fall + rise))
        over = F.when(h <= following, F.least(_lit(left) + h * _lit(rise), cross)).otherwise(
            F.greatest(_lit(c) - following * _lit(fall), cross))
        points += [F.floor(over).cast("double"), F.ceil(over).cast("double")]
    return points


def centroid(terms: dict[str, tuple], acts: list[Column]) -> Column:
    """Centroid of y(x) = max over terms of min(activation, triangle(x)) on 0-100.

    The curve is taken as straight between the integers 0-100 and each term's
    clipping points, and integrated with the trapezoid rule. Only knots at
    which it may bend are evaluated, as others add nothing. ``terms`` are in
    order, and only neighbours overlap. ``acts`` should be plain references
    (see ``bind``); each is read once per knot.
    """
    xs = F.sort_array(F.array(*bends(terms, acts)))

    def curve(x):
        parts = [F.least(h, tri(x, a, b, c)) for (a, b, c), h in zip(terms.values(), acts)]
        return F.greatest(*parts)

    pts = F.transform(xs, lambda x: F.struct(x.alias("x"), curve(x).alias("y")))

    def start(first):
        return F.struct(
            first["x"].alias("px"), first["y"].alias("py"), _lit(0.0).alias("area"), _lit(0.0).alias("moment")
        )

    def step(acc, p):
        dx = p["x"] - acc["px"]
        y1, y2, x1, x2 = acc["py"], p["y"], acc["px"], p["x"]
        return F.struct(
            x2.alias("px"),
            y2.alias("py"),
            (acc["area"] + dx * (y1 + y2) / 2).alias("area"),
            (acc["moment"] + dx * (x1 * (2 * y1 + y2) + x2 * (y1 + 2 * y2)) / 6).alias("moment"),
        )

    return bind(pts, lambda p: F.aggregate(p, start(p.getItem(0)), step, lambda acc: acc["moment"] / acc["area"]))


def grade(rul: Column, unc: Column) -> Column:
    """Struct of risk_level, maintenance_action, risk_label and action_label.

    Both labels come from the risk score; the action score is reported only.
    NULL RUL gives a NULL struct. Activations and scores are bound once.
    """
    acts = activations(memberships(rul, unc))
    bound = F.struct(*[c.alias(n) for n, c in acts.items()])

    def scores(s):
        risk = centroid(RISK_TERMS, [s[f"risk_{t}"] for t in RISK_TERMS])
        action = centroid(ACTION_TERMS, [s[f"action_{t}"] for t in ACTION_TERMS])
        return bind(
            F.struct(risk.alias("r"), action.alias("a")),
            lambda v: F.struct(
                v["r"].alias("risk_level"),
                v["a"].alias("maintenance_action"),
                risk_label(v["r"]).alias("risk_label"),
                action_label(v["r"]).alias("action_label"),
            ),
        )

    return F.when(rul.isNotNull(), bind(bound, scores))


def risk_label(level: Column) -> Column:
    expr = F.when(level.isNull(), F.lit(None).cast("string"))
    for bound, label, _ in LABEL_BANDS:
        expr = expr.when(level < bound, label)
    return expr.otherwise(TOP_LABEL[0])


def action_label(level: Column) -> Column:
    expr = F.when(level.isNull(), F.lit(None).cast("string"))
    for bound, _, action in LABEL_BANDS:
        expr = expr.when(level < bound, action)
    return expr.otherwise(TOP_LABEL[1])


def recommendation(label: Column) -> Column:
    return F.try_element_at(
        F.create_map(*[x for k, v in RECOMMENDATIONS.items() for x in (F.lit(k), F.lit(v))]), label
    )


def risk_score(label: Column) -> Column:
    """Display rank: 20 LOW, 50 MEDIUM, 75 HIGH, 95 CRITICAL, else NULL."""
    m = F.create_map(*[x for k, v in RISK_SCORES.items() for x in (F.lit(k), F.lit(v))])
    return F.when(label.isNotNull(), F.try_element_at(m, label)).cast("int")


def threshold_columns(rul: Column) -> dict[str, Column]:
    """Crisp RUL bands that ignore uncertainty; scores are on their own scale."""
    r = F.nanvl(rul, _lit(0.0))

    def chain(pick):
        expr = F.when(rul.isNull(), F.lit(None))
        for band in THRESHOLD_BANDS:
            expr = expr.when(r < band[0], F.lit(pick(band)))
        return expr.otherwise(F.lit(pick((None,) + THRESHOLD_TOP)))

    return {
        "risk_level": chain(lambda b: b[3]).cast("double"),
        "maintenance_action": chain(lambda b: b[4]).cast("double"),
        "risk_label": chain(lambda b: b[1]).cast("string"),
        "action_label": chain(lambda b: b[2]).cast("string"),
    }
