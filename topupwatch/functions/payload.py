"""Decoding of the flat JSON log payload.

A payload is valid only when it is exactly one JSON object (JSON white space
around it allowed).  Spark's JSON reader stops after the first complete value
and ignores whatever follows, so the text is wrapped in ``[`` ... ``]`` and
parsed as an array: trailing garbage or a second object then makes the whole
array unparsable, and a valid payload yields an array of exactly one object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The sixteen log fields, in report order: the seven the reports read, then
# the rest of the typed record.  Spellings are the gateways' wire format.
LOG_FIELDS = (
    "serviceName", "interFacRst", "bussinessRst", "provinceCode", "requestId",
    "receiveNotifyTime", "chargefee", "shouldfee", "prodCnt", "channelCode",
    "clientIp", "endReqTime", "orderId", "viceName", "startReqTime", "sysId",
)

# Every field is read as a nullable string; numbers and nested values keep their JSON text.
def _payload_schema(fields: tuple[str, ...]) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in fields]))


_PARSED = "_payload"

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Values whose text the reader would change: nested ones, -0, fractions and
# exponents (it turns 12345678.90 into a double).  Most payloads hold none.
_ODD_NUMBER = r":\s*(?:-0\s*[,}]|-?[0-9]+[.eE])"
_NESTED = r":\s*[\[{]"

# A JSON number as the value of a log field.  Quoted before parsing, it keeps
# its text.  Inside another string the field's quotes are escaped, so they do
# not match.
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_FIELD_NUMBER = r'("(?:%s)"\s*:\s*)(' + _NUMBER + r")(?=\s*[,}])"

# Strings, brackets, and what lies between them.
_JSON_PARTS = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[\[{\]}]|[^"\[\]{}]++'


# What may stand between strings and brackets.  The reader lets some other words and
# numbers pass inside nested values.
_BETWEEN = rf"^(?:[\s:,]|true|false|null|{_NUMBER}(?![0-9.eE+-]))*+\z"
_BREAK = '!"!'       # no JSON, inside a string or outside


def _nested_as_text(text: Column) -> Column:
    """The payload with its nested values and its numbers turned into strings of their text."""
    def escaped(part):
        for raw, written in (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
            part = F.replace(part, F.lit(raw), F.lit(written))
        return part

    def add(done, part):
        depth = done["depth"] + F.when(part.isin("{", "["), 1).when(part.isin("}", "]"), -1).otherwise(0)
        whole = part.startswith('"') | part.isin("{", "}", "[", "]") | part.rlike(_BETWEEN)
        own = F.when(part.startswith('"'), part).otherwise(F.regexp_replace(part, rf"(?<![0-9.eE+-])({_NUMBER})(?![0-9.eE+-])", '"$1"'))
        piece = (F.when((done["depth"] == 1) & (depth == 2), F.concat(F.lit('"'), part))
                 .when((done["depth"] == 2) & (depth == 1), F.concat(part, F.lit('"')))
                 .when(depth >= 2, escaped(part)).otherwise(own))
        return F.struct(depth.alias("depth"), F.concat(done["text"], F.when(whole, piece).otherwise(_BREAK)).alias("text"))

    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    return F.aggregate(F.regexp_extract_all(text, F.lit(_JSON_PARTS), F.lit(0)), start, add, lambda done: done["text"])


def _is_nested(text: Column) -> Column:
    """Whether a value can be nested; few payloads have a second bracket, so few need the pattern."""
    return (text.contains("[") | F.substring(text, 2, 1 << 30).contains("{")) & text.rlike(_NESTED)


def _wrapped_parse(text: Column, fields: tuple[str, ...]) -> Column:
    """The payload's object; a nested one also as it stands, so its faults still show."""
    exact = (F.when(_is_nested(text), F.concat(_nested_as_text(text), F.lit(","), text))
             .when(~text.rlike(_ODD_NUMBER), text).otherwise(F.regexp_replace(text, _FIELD_NUMBER % "|".join(fields), '$1"$2"')))
    return F.from_json(F.concat(F.lit("["), exact, F.lit("]")), _payload_schema(fields), STRICT)


def _one_value(text: Column) -> Column:
    """False for ``{...}] {...}``, which the array wrapper alone would accept."""
    followed = F.get_json_object(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')), "$.end")
    return ~(text.contains("]") & text.rlike(r"\}\s*\]")) | followed.isNotNull()


def decode_payload(df: DataFrame, text_col: str, keep: list[str],
                   fields: tuple[str, ...] = LOG_FIELDS) -> DataFrame:
    """Return ``keep`` columns, ``corrupt`` and one string column per field.

    ``fields`` may name any top-level members of the payload.

    The parse is produced by a generator so that Catalyst keeps a single JSON
    parse per row instead of copying it into every later predicate.
    """
    text = F.col(text_col)
    # One generator row per input row: the parse and the trailing-text check
    # are computed here once, and later predicates only read their results.
    probe = F.struct(_wrapped_parse(text, fields).alias("objects"), F.when(_is_nested(text), 2).otherwise(1).alias("expected"),
                     (F.rtrim(text, F.lit(" \t\r\n")).endswith("}") & _one_value(text)).alias("closed"))
    parsed = df.select(*keep, F.explode(F.array(probe)).alias(_PARSED))
    objects = F.col(f"{_PARSED}.objects")
    record = F.when(F.coalesce(F.col(f"{_PARSED}.closed"), F.lit(False))
                    & (F.size(objects) == F.col(f"{_PARSED}.expected")), objects.getItem(0))
    parsed = parsed.select(*keep, record.alias("_record"))
    return parsed.select(
        *keep, F.col("_record").isNull().alias("corrupt"),
        *[F.col("_record").getField(name).alias(name) for name in fields])


def _field_list_sql(source: str) -> str:
    return ",\n    ".join(
        f"CASE WHEN NOT corrupt THEN json_extract_string({source}, '$.{name}') END AS {name}"
        for name in LOG_FIELDS)


def corrupt_sql(source: str) -> str:
    """DuckDB: true unless ``source`` is one JSON object."""
    return (f"NOT coalesce(CASE WHEN json_valid({source}) "
            f"THEN json_type({source}) = 'OBJECT' ELSE false END, false)")


# DuckDB: distinct broker records decoded into the log fields (CTE ``fields``).
DECODED_RECORDS_SQL = f"""records AS (
  SELECT DISTINCT topic, "partition", "offset", value,
         {corrupt_sql('value')} AS corrupt
  FROM topup_messages
),
fields AS (
  SELECT topic, "partition", "offset", corrupt,
    {_field_list_sql('value')}
  FROM records
)"""

# DuckDB: archived lines decoded into the log fields (CTE ``lfields``).
DECODED_LINES_SQL = f"""lraw AS (
  SELECT file_name, line_no, line, {corrupt_sql('line')} AS corrupt FROM archive_lines
),
lfields AS (
  SELECT file_name, line_no, corrupt,
    {_field_list_sql('line')}
  FROM lraw
)"""
