"""Column expressions for numbers and identifiers. Downstream of the readers, missing values are always null."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    replace,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

# An asset id is the prefix shared by the ids of the asset's securities.
ASSET_ID_LENGTH = 6
DECIMAL_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def extract_asset_id(security_id: Column | str) -> Column:
    return substring(security_id, 1, ASSET_ID_LENGTH)


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return expr(f"if(abs(`{column}`) < double('inf'), `{column}`, null)")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent. A plain cast would also accept ``1d`` or ``NaN``."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def sum_terms(terms: Iterable[str]) -> Column:
    """Sum SQL expressions left to right, so that identical rows give identical results."""
    return expr(" + ".join(terms) or "0")


def count_missing(columns: Iterable[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    return sum_terms(f"int(`{column}` is null)" for column in columns)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null.

    A conjunction lets the optimizer handle each column separately. Given a single condition on all of them,
    it would infer a constraint for every subset of aliased columns.
    """
    return expr(" and ".join(f"`{column}` is not null" for column in columns) or "true")


def number_array(columns: Iterable[str]) -> Column:
    """Combine ``columns`` into one ``array<double>``."""
    return expr(
        f"cast(array({', '.join(f'`{column}`' for column in columns)}) as array<double>)"
    )


def name_array(columns: Iterable[str]) -> Column:
    """The names themselves as one ``array<string>``, to go with ``number_array``."""
    return expr(f"cast(array({', '.join(map(repr, columns))}) as array<string>)")


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash ``seed`` and ``keys`` to a uniform number in [0, 1), independent of row order and task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / 2.0**53


def quote_csv_field(text: Column) -> Column:
    """Quote ``text`` as a CSV field, escaping embedded quotes."""
    return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
