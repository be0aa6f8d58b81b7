"""Business rules shared across jobs. Label comparisons are case- and whitespace-sensitive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FlagRule:
    """Flags a transaction as suspicious when its amount exceeds the limit for its type, regardless of currency."""

    general_limit: int = 10_000
    international_limit: int = 5_000

    def reason(self, amount_col: str = "amount") -> Column:
        """Return the reason the transaction is flagged, or null if it is not flagged."""
        return F.expr(f"""CASE WHEN {amount_col} > {self.general_limit} THEN 'large'
                     WHEN {amount_col} > {self.international_limit} AND transaction_type = 'INTERNATIONAL'
                     THEN 'large_international' END""")

    def fires(self, amount_col: str = "amount") -> Column:
        """Return whether the transaction is flagged as suspicious. The result is never null."""
        return self.reason(amount_col).isNotNull()


DEFAULT_RULE = FlagRule()


def is_completed() -> Column:
    """Return true for completed transactions, meaning that funds were actually transferred."""
    return F.col("status") == "COMPLETED"


def is_outflow() -> Column:
    """Return true for non-purchase outflows: withdrawals, transfers and international transactions."""
    return F.col("transaction_type").isin("WITHDRAWAL", "TRANSFER", "INTERNATIONAL")


def is_successful(*activity_types: str) -> Column:
    """Return true for successful activities of the given types with a non-null user ID and timestamp."""
    return (
        F.col("activity_type").isin(*activity_types)
        & F.col("success")
        & F.col("user_id").isNotNull()
        & F.col("activity_time").isNotNull()
    )


def reporting_category() -> Column:
    """Return the category that reports group by, replacing null with UNCATEGORIZED."""
    return F.coalesce("category", F.lit("UNCATEGORIZED")).alias("category")


def coalesce_unknown(label: Column | str) -> Column:
    """Return ``label``, replacing null with UNKNOWN."""
    return F.coalesce(label, F.lit("UNKNOWN"))
