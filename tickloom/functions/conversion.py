"""Column expressions for price conversion and its status flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.numbers import divide, round_half_away

# Error messages for prices that require conversion but lack the necessary inputs.
NO_FACTOR = "No conversion factor"
NO_SPOT_RATE = "No spot rate in window"


def scale_offset_round(
    price: Column, factor: Column, rate: Column, digits: int = 2
) -> Column:
    """Return ``price / factor + rate``, rounded. The rate is added as prices are points over spot."""
    return round_half_away(divide(price, factor) + rate, digits)


class Conversion:
    """Build price conversion expressions from the names of the rule and spot rate columns.

    Conversion is required only when the rule's flag is true: a false flag, a null flag or a missing
    rule leaves the price unchanged. The status flags and the error message are never null.
    """

    def __init__(
        self,
        flag_col: str = "convert_price",
        factor_col: str = "conversion_factor",
        rate_col: str = "spot_mid_rate",
    ) -> None:
        self._factor = F.col(factor_col)
        self._rate = F.col(rate_col)
        self._is_wanted = F.col(flag_col).eqNullSafe(True)
        self._is_possible = F.isnotnull(factor_col) & F.isnotnull(rate_col)

    def convert_price(self, price_col: str = "price") -> Column:
        """Convert the price where required (null if an input is missing), else leave it unchanged."""
        original_price = F.col(price_col)
        converted_price = scale_offset_round(original_price, self._factor, self._rate)
        return F.when(self._is_wanted, converted_price).otherwise(original_price)

    def conversion_applied(self) -> Column:
        """Return true where conversion is required and both factor and rate are non-null."""
        return self._is_wanted & self._is_possible

    def insufficient_data(self) -> Column:
        """Return true where conversion is required but the factor or the rate is null."""
        return self._is_wanted & ~self._is_possible

    def error_message(self) -> Column:
        """Return why data is insufficient, or an empty string. A missing factor takes precedence."""
        reason = F.when(F.isnull(self._factor), NO_FACTOR).otherwise(NO_SPOT_RATE)
        return F.when(self.insufficient_data(), reason).otherwise("")

    def status(self) -> list[Column]:
        """Return both status flags and the error message, aliased to their output column names."""
        return [
            self.conversion_applied().alias("conversion_applied"),
            self.insufficient_data().alias("insufficient_data"),
            self.error_message().alias("error_message"),
        ]

    def outcome(self) -> list[Column]:
        """Return ``new_price``, computed from ``price``, followed by the status columns."""
        return [self.convert_price().alias("new_price"), *self.status()]
