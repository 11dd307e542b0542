"""Monetary amounts are read and written as doubles, but summed and compared as exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywatch.functions import ColumnOrName, as_column, holds
from tallywatch.functions.numbers import sum_or_zero

# At or above this magnitude, a double cannot reliably represent cents.
MONEY_LIMIT = 1e13

# Transaction types treated as inflows. Every other type, including null, is an outflow.
INFLOW_TYPES = ("deposit", "payment")


def is_money(value: ColumnOrName) -> Column:
    """Check whether the value is small enough for cent precision. Never true for null or NaN."""
    return F.abs(value) < MONEY_LIMIT


def to_the_cent(value: ColumnOrName) -> Column:
    """Cast the value to a decimal with two places, rounding half away from zero."""
    return as_column(value).try_cast("decimal(18,2)")


def sum_money(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum values as exact decimals, optionally filtered by `where`. Return 0 if there are none."""
    return sum_or_zero(to_the_cent(value), where)


def is_inflow(transaction_type: ColumnOrName = "transaction_type") -> Column:
    """Check whether the transaction is an inflow. The result is never null."""
    return holds(as_column(transaction_type).isin(*INFLOW_TYPES))


def outflow(amount: ColumnOrName = "amount") -> Column:
    """Return the amount rounded to cents for an outflow, otherwise 0."""
    return F.when(is_inflow(), 0).otherwise(to_the_cent(amount))


def inflow_amount(amount: ColumnOrName = "amount") -> Column:
    """Return the amount rounded to cents for an inflow, otherwise 0."""
    return F.when(is_inflow(), to_the_cent(amount)).otherwise(0)


def ledger_balances(running_balance: Column) -> list[Column]:
    """Derive a transaction's `ledger_opening` and `ledger_closing` from the running balance.

    For an outflow, opening is the running balance and closing is that balance minus the amount.
    An inflow is treated as already included in the running balance, so closing is the running
    balance and opening is that balance minus the amount.
    """
    return [
        (running_balance - inflow_amount()).cast("double").alias("ledger_opening"),
        (running_balance - outflow()).cast("double").alias("ledger_closing"),
    ]


def carried_balance(opening: ColumnOrName, closing: ColumnOrName) -> Column:
    """Recover a transaction's running balance. This is the inverse of `ledger_balances`."""
    return to_the_cent(
        F.when(is_inflow(), as_column(closing)).otherwise(as_column(opening))
    )
