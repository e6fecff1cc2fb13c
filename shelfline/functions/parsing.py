"""Column expressions that turn scraped listing text into typed values.

All of them are native Catalyst expressions, so they run inside whole-stage
code generation with no Python on the executors. Each returns null where the
text cannot be read; callers record that null as a parse failure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rupees per pound, the fixed conversion rate of the catalogue.
GBP_TO_INR = 105.50

# Rating words on a listing and the number of stars each stands for.
RATING_WORDS = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}

# A price is the first run of ASCII digits and dots in the price text.
PRICE_RUN = "[0-9.]+"

# Availability phrases, tested in this order on the lower-cased text.
IN_STOCK_PHRASE = "in stock"
OUT_OF_STOCK_PHRASE = "out of stock"


def price_gbp(price: Column) -> Column:
    """First run of digits and dots read as a double; null if none or not a number.

    '£1,234.50' reads 1.0 and 'Rs. 45' fails, because only the first run counts.
    """
    run = F.regexp_extract(price, PRICE_RUN, 0)
    return F.when(run != F.lit(""), run.try_cast("double"))


def repaired_price_gbp(price: Column) -> Column:
    """The price in pounds with thousands and decimal marks told apart; null for other currencies and junk.

    The last dot or comma is the decimal mark, unless it is a comma before exactly three digits in
    an amount without dots. '£1,234.50' and '1.234,50' read 1234.5, '1,234' reads 1234.
    """
    amount = F.regexp_extract(price, "[0-9]([0-9.,]*[0-9])?", 0)
    mark = F.regexp_extract(amount, "([.,])[0-9]*$", 1)
    thousands = ~amount.contains(".") & amount.rlike(",[0-9]{3}$")
    number = (F.when(thousands, F.replace(amount, F.lit(","), F.lit("")))
              .when(amount.rlike(r"\..*\.") & (mark == ".") | amount.rlike(",.*,") & (mark == ","), F.lit(None))
              .when(mark == ",", F.translate(amount, ",.", "."))
              .otherwise(F.replace(amount, F.lit(","), F.lit(""))))
    in_pounds = price.contains("£") | price.contains("GBP") | price.rlike(r"^[0-9.,\s\p{Z}]*$")
    return F.when(in_pounds & (amount != ""), number.try_cast("double"))


def rating_value(star_rating: Column) -> Column:
    """Exact, case-sensitive rating word to 1..5; null for anything else."""
    expr = None
    for word, stars in RATING_WORDS.items():
        cond = star_rating == F.lit(word)
        expr = F.when(cond, F.lit(stars)) if expr is None else expr.when(cond, F.lit(stars))
    return expr.cast("int")


def in_stock_flag(availability: Column) -> Column:
    """True if the text contains 'in stock', else false if 'out of stock', else null."""
    low = F.lower(availability)
    return (F.when(low.contains(IN_STOCK_PHRASE), F.lit(True))
            .when(low.contains(OUT_OF_STOCK_PHRASE), F.lit(False)))


def price_inr(price_gbp_col: Column, rate: float = GBP_TO_INR) -> Column:
    """Pounds to rupees, to two places: rint(price * rate * 100) / 100.

    The product is formed in that order and rounded half to even, which is the
    rounding the saved catalogue outputs show; round() or decimal arithmetic
    disagree with them on half-penny products.
    """
    return F.rint(price_gbp_col * F.lit(float(rate)) * F.lit(100.0)) / F.lit(100.0)


def is_missing_text(col: Column) -> Column:
    """Null or the empty string (white space alone is not missing)."""
    return col.isNull() | (col == F.lit(""))


def host_of(url: Column) -> Column:
    """The host part of an absolute URL: between '://' and the next '/'."""
    return F.regexp_extract(url, "^[^:/]*://([^/]*)", 1)


def double_text(col: Column) -> Column:
    """Shortest decimal text of a double with at least one digit after the point.

    Casting a double to text gives scientific notation outside [1e-3, 1e7);
    those values go through an exact decimal instead.
    """
    plain = col.cast("string")
    wide = F.when(F.abs(col) >= F.lit(1.0), col.try_cast("decimal(38,10)").cast("string")) \
        .otherwise(col.try_cast("decimal(38,37)").cast("string"))
    trimmed = F.regexp_replace(wide, "0+$", "")
    fixed = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    return F.when(col.isNull(), F.lit(None).cast("string")) \
        .when(plain.contains("E"), F.coalesce(fixed, plain)).otherwise(plain)
