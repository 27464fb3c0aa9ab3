"""Build templated alerts from flagged payments."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit, struct, when

from paylens.functions.payments import amount_or_zero

ALERT_TYPES = ("VOLUME", "VALUE")
CATEGORIES = ("GENERAL", "TERMINALS", "CARDS", "CHANNELS")
FALLBACK_TEMPLATE_KEY = ("VOLUME", "GENERAL")

# Payment columns included in an alert, in addition to its time and amount.
SNAPSHOT_COLUMNS = (
    "transaction_id",
    "transaction_amount",
    "merchant_id",
    "terminal_id",
    "pan",
)

RECOMMENDATION = "Review this payment and confirm it with the merchant or cardholder before it settles."

_DEFAULT_TEMPLATES = {
    ("VOLUME", "GENERAL"): (
        "Unusual payment activity",
        "This payment stands out from recent traffic.",
    ),
    ("VOLUME", "TERMINALS"): (
        "Unusual activity at a terminal",
        "Check the terminal's latest payments.",
    ),
    ("VOLUME", "CARDS"): (
        "Unusual activity on a card",
        "Make sure that the holder still has the card.",
    ),
    ("VOLUME", "CHANNELS"): (
        "Unusual activity on a channel",
        "Look for a fault or abuse on this channel.",
    ),
    ("VALUE", "GENERAL"): (
        "Unusual takings",
        "The sums paid are far from what this merchant usually takes.",
    ),
}


@dataclass(frozen=True)
class AlertTemplates:
    """Prompt and description templates keyed by alert type and category. Missing keys use ``FALLBACK_TEMPLATE_KEY``."""

    wording: Mapping[tuple[str, str], tuple[str, str]] = field(
        default_factory=_DEFAULT_TEMPLATES.copy
    )

    @classmethod
    def from_table(cls, templates: DataFrame) -> AlertTemplates:
        """Load the templates for supported alert types and categories. Collects at most eight rows."""
        supported = templates.filter(
            col("alert_type").isin(*ALERT_TYPES) & col("category").isin(*CATEGORIES)
        )
        rows = supported.dropDuplicates(["alert_type", "category"]).collect()
        loaded_templates = {
            (row.alert_type, row.category): (row.prompt, row.description)
            for row in rows
        }
        return cls(
            {
                FALLBACK_TEMPLATE_KEY: _DEFAULT_TEMPLATES[FALLBACK_TEMPLATE_KEY],
                **loaded_templates,
            }
        )

    def lookup(self, alert_type: Column, category: Column) -> Column:
        """Return the matching template as a struct of ``prompt`` and ``description``."""

        def build_struct(template_key: tuple[str, str]) -> Column:
            prompt, description = self.wording[template_key]
            return struct(
                lit(prompt).alias("prompt"), lit(description).alias("description")
            )

        matches = [
            when((alert_type == t) & (category == c), build_struct((t, c)))
            for t, c in self.wording
        ]
        return coalesce(*matches, build_struct(FALLBACK_TEMPLATE_KEY))


def alert_category() -> Column:
    """Return ``TERMINALS`` if the payment has a terminal ID, else ``CARDS`` if it has a PAN, else ``GENERAL``."""
    return (
        when(col("terminal_id") != "", "TERMINALS")
        .when(col("pan") != "", "CARDS")
        .otherwise("GENERAL")
    )


def build_alerts(
    scored_txns: DataFrame,
    templates: AlertTemplates = AlertTemplates(),
    key: str = "id",
    alert_type: Column | str = "VOLUME",
    category: Column | str | None = None,
) -> DataFrame:
    """Build one alert per flagged payment, with the template text and a snapshot of the payment.

    ``category`` defaults to :func:`alert_category`. ``terminal_id`` is populated only for ``TERMINALS`` alerts,
    and ``pan`` only for ``CARDS`` alerts.
    """
    type_col = lit(alert_type)
    category_col = col("category")
    template = templates.lookup(type_col, category_col)
    return (
        scored_txns.filter("is_flagged")
        .withColumn("category", alert_category() if category is None else lit(category))
        .select(
            key,
            "category",
            format_string("%s Anomaly Detected (%s)", type_col, category_col).alias(
                "title"
            ),
            template["prompt"].alias("prompt"),
            template["description"].alias("description"),
            coalesce("transaction_id", lit("N/A")).alias("transaction_id"),
            "transaction_time",
            amount_or_zero().alias("amount"),
            coalesce("merchant_id", lit("N/A")).alias("merchant_id"),
            when(category_col == "TERMINALS", col("terminal_id")).alias("terminal_id"),
            when(category_col == "CARDS", col("pan")).alias("pan"),
            lit(RECOMMENDATION).alias("recommendation"),
        )
    )
