"""Exported priced-lot files as raw lines: parsed by the column order that each file's own header gives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardstick.functions.csvfields import csv_fields
from yardstick.schemas import AUCTION_COLUMNS, MONEY
from yardstick.sources.history import BOM

_WHOLE = r"^-?\d+$"
_AMOUNT = r"^(-?\d+)(?:\.(\d{1,10})(\d*))?$"


def _amount(text: Column) -> Column:
    """A decimal number rounded half to even to cents; null for any other text and for amounts beyond DECIMAL(14,2)."""
    # Digits after the tenth can only tell a tie from a larger value, so one digit stands for them.
    rest = F.when(F.regexp_extract(text, _AMOUNT, 3).rlike("[1-9]"), "1").otherwise("0")
    exact = F.concat(F.regexp_extract(text, _AMOUNT, 1), F.lit("."), F.rpad(F.regexp_extract(text, _AMOUNT, 2), 10, "0"), rest)
    return F.when(text.rlike(_AMOUNT), F.bround(exact.try_cast("decimal(38,11)"), 2).try_cast(MONEY))


def parsed_lot_lines(lines: DataFrame) -> DataFrame:
    """Data and malformed lines of priced-lot files in one frame, with ``kind``.

    Line 1 of a file names its columns, in any order; other columns than the twelve of a priced lot are ignored. Blank lines are
    skipped. A line is malformed if it has more or fewer fields than its header, and all lines of a file are, its first one
    included, if no line 1 names each lot column exactly once. Data lines have typed values: empty text is null, and so is a
    number that does not parse. Malformed lines keep their ``text``.
    """
    line = F.when(F.col("line_no") == 1, F.regexp_replace("line", f"^{BOM}", "")).otherwise(F.col("line"))
    split = lines.where("line <> ''").withColumn("fields", csv_fields(line))
    named_once = [F.size(F.filter("fields", lambda field: field == name)) == 1 for name in AUCTION_COLUMNS]
    places = F.array(*[F.array_position("fields", name) for name in AUCTION_COLUMNS])
    headers = (
        split.where("line_no = 1")
        .withColumn("good", F.forall(F.array(*named_once), lambda once: once))
        .where("good")
        .groupBy("file_name")
        .agg(F.first(F.struct(F.size("fields").alias("width"), places.alias("places"))).alias("header"))
    )
    joined = split.join(headers, "file_name", "left").where("line_no <> 1 or header is null")
    is_data = F.col("header").isNotNull() & (F.size("fields") == F.col("header.width"))
    known = joined.withColumn("kind", F.when(is_data, "data").otherwise("malformed"))
    values = {name: F.get("fields", (F.col("header.places")[i] - 1).cast("int")) for i, name in enumerate(AUCTION_COLUMNS)}
    typed = {name: F.nullif(value, F.lit("")) for name, value in values.items()}
    typed["auction_id"] = F.when(values["auction_id"].rlike(_WHOLE), values["auction_id"].try_cast("bigint"))
    typed |= {name: _amount(values[name]) for name in AUCTION_COLUMNS[3:]}
    data = F.col("kind") == "data"
    return known.select("file_name", "line_no", *[F.when(data, value).alias(name) for name, value in typed.items()],
                        F.when(~data, F.col("line")).alias("text"), "kind")
