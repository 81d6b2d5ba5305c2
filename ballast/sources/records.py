"""Records of CSV and JSON files whose whole text is in a column.

Uploaded files come in any shape, so nothing is taken on trust: columns are found
by name, and a record that doesn't fit is kept apart with the reason, instead of
turning into nulls. Splitting and checking are Spark SQL expressions.

CSV follows RFC 4180: a field that begins with a quote can hold commas, line
breaks and doubled quotes. A byte order mark at the start is passed over. JSON
files have one object per line. Blank lines don't count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+(?:"[^,\n]*+|\z)|[^,\n]*+)'
_RECORD = rf"\G({_FIELD}(?:,{_FIELD})*+)(?:\n|\z)"
_OPEN_QUOTE = r'^"[^"]*+(?:""[^"]*+)*+\z'
_WHITE_SPACE = " \t\n\r\x0b\x0c"
PLAIN_NUMBER = r"^[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)$"


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(_WHITE_SPACE))


def _not_blank(lines: Column) -> Column:
    return F.filter(lines, lambda line: _trimmed(line) != "")


def csv_records(text: Column) -> Column:
    """The records of a CSV text, the header first."""
    return _not_blank(F.regexp_extract_all(F.ltrim(text, F.lit("\ufeff")), F.lit(_RECORD), F.lit(1)))


def csv_fields(record: Column) -> Column:
    """The fields of a record as they are written."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(rf"\G,({_FIELD})"), F.lit(1))


def csv_value(field: Column) -> Column:
    """What a field says, without quotes around it."""
    plain = F.replace(F.regexp_replace(field, r'^"([^"]*+(?:""[^"]*+)*+)"?', "$1"), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), plain).otherwise(field)


def _named(names: Column, values: Column, wanted: str) -> Column:
    """The value under a name, null if there is none."""
    at = F.array_position(names, wanted).cast("int")
    value = _trimmed(F.when(at > 0, F.get(values, at - 1)))
    return F.when(value != "", value)


def _explained(records: DataFrame, columns: tuple[str, ...], found: Column) -> DataFrame:
    return records.select("file_id", "portfolio_id", "record", "raw", "fault", *(found[c].alias(c) for c in columns))


def _csv_rows(files: DataFrame, columns: tuple[str, ...], needed: tuple[str, ...]) -> DataFrame:
    lines = files.withColumn("lines", csv_records(F.col("content")))
    headed = lines.withColumn("names", F.transform(csv_fields(F.get("lines", F.lit(0))), lambda f: F.lower(_trimmed(csv_value(f)))))
    has_needed = F.lit(True)
    for name in needed:
        has_needed = has_needed & F.array_contains("names", name)
    body = F.slice("lines", F.lit(2), F.size("lines"))
    no_header = F.array(F.get("lines", F.lit(0)))
    rows = headed.withColumn("usable", has_needed).select(
        "file_id", "portfolio_id", "names", "usable", F.posexplode(F.when(F.col("usable"), body).otherwise(no_header)).alias("at", "raw"))
    rows = rows.withColumn("fields", F.when(F.col("usable"), csv_fields(F.col("raw"))))
    size, width = F.size("fields"), F.size("names")
    fault = (F.when(~F.col("usable"), F.lit(f"the header lacks {' or '.join(needed)}"))
             .when(F.exists("fields", lambda f: f.rlike(_OPEN_QUOTE)), F.lit("a quote stays open"))
             .when(size != width, F.concat(size.cast("string"), F.lit(" fields instead of "), width.cast("string"))))
    values = F.transform("fields", csv_value)
    record = F.when(F.col("usable"), F.col("at") + 1).otherwise(0)
    return _explained(rows.withColumns({"values": values, "fault": fault, "record": record}), columns,
                      F.struct(*(_named(F.col("names"), F.col("values"), c).alias(c) for c in columns)))


def _json_rows(files: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    rows = files.select("file_id", "portfolio_id", F.posexplode(_not_blank(F.split("content", "\n", -1))).alias("at", "raw"))
    # Read as the only element of a list, since text after an object would otherwise pass.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    objects = F.from_json(F.concat(F.lit("["), _trimmed(F.col("raw")), F.lit("]")), "array<map<string,string>>", strict)
    rows = rows.withColumn("objects", objects).withColumn("entries", F.map_entries(F.get("objects", F.lit(0))))
    is_object = F.col("entries").isNotNull() & (F.size("objects") == 1)
    rows = rows.withColumns({"fault": F.when(~is_object, "not a JSON object"), "record": F.col("at") + 1,
                             "names": F.transform("entries", lambda e: F.lower(_trimmed(e["key"]))),
                             "values": F.transform("entries", lambda e: e["value"])})
    return _explained(rows, columns, F.struct(*(_named(F.col("names"), F.col("values"), c).alias(c) for c in columns)))


def _empty_rows(files: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return files.select("file_id", "portfolio_id", F.lit(0).alias("record"), F.col("content").alias("raw"),
                        F.lit("the file is empty").alias("fault"), *(F.lit(None).cast("string").alias(c) for c in columns))


def position_records(files: DataFrame) -> DataFrame:
    """One row per record of uploaded broker files, accepted or rejected with a ``reason``.

    ``files`` has file_id, portfolio_id, format and content; one row per file. A record needs a symbol
    and a quantity, and quantity and price must be plain decimal numbers. Rejected ones
    have no values, but their ``raw`` text. A file without content or without the needed columns is rejected
    as a whole, as record 0.
    """
    columns, is_json = ("symbol", "quantity", "price", "asset_class"), F.lower(_trimmed(F.coalesce("format", F.lit("")))) == "json"
    empty = _trimmed(F.ltrim(F.coalesce("content", F.lit("")), F.lit("\ufeff"))) == ""
    rows = (_csv_rows(files.where(~empty & ~is_json), columns, ("symbol", "quantity"))
            .unionByName(_json_rows(files.where(~empty & is_json), columns)).unionByName(_empty_rows(files.where(empty), columns)))
    reason = F.coalesce(F.col("fault"), F.when(F.col("symbol").isNull(), "no symbol"), F.when(F.col("quantity").isNull(), "no quantity"),
                        *(F.when(~F.col(c).rlike(PLAIN_NUMBER), F.concat(F.lit(f"{c} is not a number: "), c)) for c in ("quantity", "price")))
    rows = rows.withColumn("reason", reason)
    kept = lambda value: F.when(F.col("reason").isNull(), value)
    return rows.select("file_id", F.col("record").cast("int").alias("record"), "portfolio_id", F.col("reason").isNotNull().alias("rejected"),
                       kept(F.upper("symbol")).alias("symbol"), kept(F.col("quantity").try_cast("double")).alias("quantity"),
                       kept(F.col("price").try_cast("double")).alias("price"), kept(F.lower("asset_class")).alias("asset_class"),
                       "reason", F.when(F.col("reason").isNotNull(), F.col("raw")).alias("raw"))
