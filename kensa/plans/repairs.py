"""Repair of transaction feed values that differ from a loadable value only in notation.

A value that is valid as delivered is never touched, and a changed one is valid, so a
repaired feed has nothing left to repair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kensa.functions import parse
from kensa.plans import feeds, suites

WHOLE_NUMBERS = ("row_id", "sales", "quantity", "profit")
DAYS = ("order_day", "shipping_day")
#: White space of any script, full-width spaces included.
SPACE = r"[\s\p{Z}]"


def _plain(c: Column) -> Column:
    """Without outer white space, digits in ASCII."""
    trimmed = F.regexp_replace(c, rf"^{SPACE}+|{SPACE}+\z", "")
    return F.translate(trimmed, "０１２３４５６７８９", "0123456789")


def whole_number(c: Column) -> Column:
    """Without thousands commas and a fraction of zeros."""
    plain = F.regexp_replace(_plain(c), r"\.0+\z", "")
    return F.when(plain.rlike(r"^-?[0-9]{1,3}(,[0-9]{3})+\z"), F.replace(plain, F.lit(","))).otherwise(plain)


def rate(c: Column) -> Column:
    """Whole percentages as fractions with two decimals; a leading point gains a zero."""
    plain = _plain(c)
    digits = F.lpad(F.regexp_extract(plain, r"^([0-9]{1,3})%\z", 1), 3, "0")
    return (F.when(plain.rlike(r"^[0-9]{1,3}%\z"), F.concat(F.left(digits, F.lit(1)), F.lit("."), F.right(digits, F.lit(2))))
            .when(plain.startswith("."), F.concat(F.lit("0"), plain)).otherwise(plain))


def day(c: Column) -> Column:
    """``YYYY/MM/DD``, from separators - or . or eight digits; NULL if there is no such day."""
    plain = F.regexp_replace(_plain(c), r"^([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1/$2/$3")
    return F.date_format(parse.parse_slash_date(F.regexp_replace(plain, "[-.]", "/")), "yyyy/MM/dd")


def _spaceless(c: Column) -> Column:
    return F.regexp_replace(c, f"{SPACE}+", "")


def repaired_feed(lines: DataFrame, areas: DataFrame) -> DataFrame:
    """The feed with an extra column ``repaired``: the new text of each value that has one,
    else NULL, by column name."""
    def is_loadable(name: str, c: Column) -> Column:
        return feeds.typed_value(c, feeds.TRANSACTIONS.kind(name)).isNotNull()

    rules = {**dict.fromkeys(WHOLE_NUMBERS, whole_number), "discount_rate": rate, **dict.fromkeys(DAYS, day)}
    # Too many digits for the column's type are no matter of notation.
    valid = {**dict.fromkeys(WHOLE_NUMBERS, lambda c: c.rlike(parse.INTEGER_TEXT)),
             "discount_rate": lambda c: c.rlike(parse.RATE_TEXT),
             **{name: lambda c, name=name: is_loadable(name, c) for name in DAYS}}
    new = {name: F.when(~valid[name](F.col(name)) & valid[name](rule(F.col(name))), rule(F.col(name)))
           for name, rule in rules.items()}

    mode = F.lit(None).cast("string")
    for value in sorted(suites.SHIPPING_MODES, reverse=True):
        mode = F.when(_spaceless(F.col("shipping_mode")) == _spaceless(F.lit(value)), value).otherwise(mode)
    new["shipping_mode"] = F.when(~F.col("shipping_mode").isin(*suites.SHIPPING_MODES), mode)

    # Per spelling without spaces, the first area and all areas spelled so.
    known = (areas.filter("area is not null").groupBy(_spaceless(F.col("area")).alias("_spelling"))
             .agg(F.min("area").alias("_first"), F.collect_set("area").alias("_areas")))
    new["area"] = F.when(~F.array_contains("_areas", F.col("area")), F.col("_first"))
    joined = lines.join(known, _spaceless(F.col("area")) == F.col("_spelling"), "left")
    return joined.select(*lines.columns, F.struct(*[v.alias(name) for name, v in new.items()]).alias("repaired"))


def with_repairs(marked: DataFrame) -> DataFrame:
    """All rows and columns of the feed, repaired values in place."""
    changed = marked.schema["repaired"].dataType.names
    return marked.select(*[F.coalesce(f"repaired.{c}", c).alias(c) if c in changed else c
                           for c in marked.columns if c != "repaired"])


def listed_repairs(marked: DataFrame) -> DataFrame:
    """One row per repaired value: file_name, row_id (as delivered), column_name, old_value
    and new_value."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"),
                               F.col(f"repaired.{c}").alias("new_value"))
                      for c in marked.schema["repaired"].dataType.names])
    return marked.select(feeds.FILE_NAME, "row_id", F.inline(cells)).filter("new_value is not null")
