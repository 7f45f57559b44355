"""Feature engineering: build the nine risk model inputs from a request's profile."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmatch.schemas import PROFILE_SCHEMA

# Box-Cox exponents used by the pretrained risk models.
INCOME_EXPONENT = 0.3026418664067109
WEALTH_EXPONENT = 0.1336735055366279

# Model inputs, in feature vector order.
INPUT_NAMES = (
    "age",
    "gender",
    "family_members",
    "financial_education",
    "income_bc",
    "wealth_bc",
    "income_investment",
    "accumulation_investment",
    "financial_status",
)


@dataclass(frozen=True)
class FeatureTransforms:
    """Transform parameters for income and wealth. The defaults match the pretrained models.

    An income of 0 is replaced with `zero_income`, since Box-Cox is only defined at 0 for positive
    exponents. If set, `input_limit` clips the magnitude of inputs so that no exponent can cause
    an overflow.
    """

    income_exponent: float = INCOME_EXPONENT
    wealth_exponent: float = WEALTH_EXPONENT
    zero_income: float = 0.0
    input_limit: float | None = None

    def __post_init__(self):
        if not math.isfinite(
            self.income_exponent + self.wealth_exponent + self.zero_income
        ):
            raise ValueError(
                "exponents and the stand-in for zero income must be finite"
            )
        if self.zero_income < 0 or self.zero_income == 0 and self.income_exponent <= 0:
            raise ValueError(
                "this income exponent needs a stand-in above 0 for zero income"
            )

    def limited(self, value: Column) -> Column:
        if self.input_limit is None:
            return value
        clipped = F.signum(value) * self.input_limit
        return F.when(F.abs(value) > self.input_limit, clipped).otherwise(value)


PRETRAINED_TRANSFORMS = FeatureTransforms()


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.when(is_finite(value), value)


def has_valid_risk_label() -> Column:
    """Check whether a request's stored risk is a valid adviser rating, usable as a label."""
    return F.col("risk_propensity").between(0, 1)


def box_cox(value: Column, exponent: float) -> Column:
    """Apply the Box-Cox (1964) power transform, which reduces skew in long-tailed amounts."""
    return F.ln(value) if exponent == 0 else (F.pow(value, exponent) - 1) / exponent


def log_interaction(weight: Column, amount: Column) -> Column:
    return weight * F.ln(amount)


def derived_features(
    transforms: FeatureTransforms = PRETRAINED_TRANSFORMS, wealth: Column | None = None
) -> dict[str, Column]:
    """Return the three derived features. Each is null if any of its inputs is out of domain.

    The financial status uses raw wealth, not transformed wealth. Pass `wealth` to override the
    request's `wealth` column.
    """
    income = F.col("income")
    wealth = F.col("wealth") if wealth is None else wealth
    if transforms.zero_income:
        income = F.when(income == 0, transforms.zero_income).otherwise(income)
    income = F.when((income >= 0) & (income < math.inf), income)
    wealth = F.when((wealth > 0) & (wealth < math.inf), wealth)
    return {
        "financial_status": log_interaction(
            finite_or_null("financial_education"), wealth
        ),
        "income_bc": transforms.limited(box_cox(income, transforms.income_exponent)),
        "wealth_bc": transforms.limited(box_cox(wealth, transforms.wealth_exponent)),
    }


def model_inputs(
    transforms: FeatureTransforms = PRETRAINED_TRANSFORMS, wealth: Column | None = None
) -> list[Column]:
    """Return the nine unscaled inputs in feature order. A request is scorable if all are finite."""
    inputs = derived_features(transforms, wealth)
    inputs = {
        name: inputs[name] if name in inputs else F.col(name) for name in INPUT_NAMES
    }
    if transforms.input_limit is not None:
        for name in ("financial_education", "financial_status"):
            inputs[name] = transforms.limited(finite_or_null(inputs[name]))
    return list(inputs.values())


def scale(
    inputs: Sequence[Column], centers: Sequence[float], scales: Sequence[float]
) -> list[Column]:
    """Apply a fitted standard, min-max or robust scaler."""
    return [
        (value - float(center)) / float(spread)
        for value, center, spread in zip(inputs, centers, scales, strict=True)
    ]


def get_validation_rules(column_name: str) -> dict[str, str]:
    """Map each failure reason for a profile column to its SQL predicate, in evaluation order.

    Implausible but usable values, such as an age of 130, pass validation.
    """
    rules = {"missing": f"{column_name} IS NULL"}
    if PROFILE_SCHEMA[column_name].dataType.typeName() == "double":
        rules["not_finite"] = f"abs({column_name}) >= double('inf')"
    if out_of_domain := {"income": "income < 0", "wealth": "wealth <= 0"}.get(
        column_name
    ):
        rules["out_of_domain"] = out_of_domain
    return rules


def get_unscored_reason() -> Column:
    """Return (reason, bad_column) for an unscored request, based on its first invalid column.

    If the profile is valid, the cause is an overflow in the financial status or else in the score.
    """
    checks = [
        (name, *rule)
        for name in PROFILE_SCHEMA.names
        for rule in get_validation_rules(name).items()
    ]
    status_overflows = "abs(financial_education * ln(wealth)) >= double('inf')"
    checks += [("financial_status", "overflow", status_overflows)]
    checks += [("risk_propensity", "overflow", "true")]
    cases = (
        f"WHEN {predicate} THEN named_struct('reason', '{reason}', 'bad_column', '{name}')"
        for name, reason, predicate in checks
    )
    return F.expr(f"CASE {' '.join(cases)} END")
