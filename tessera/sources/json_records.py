"""Typed records from raw JSON lines.

A line is a record only if it parses as one JSON object.  Each line is parsed once into a
``VARIANT``; fields are then read by their JSON kind, so a field holding another kind than its
column's (text where a number is due, say) reads as null instead of being coerced.  Everything is
a native expression: no Python runs per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

V = "_v"
ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]00:?00)$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def parse_objects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``_v``: the parsed object, or null when the line is not one JSON object.

    The parser ignores what follows a value, so a line is parsed as the only element of an array:
    text or a second object after the first makes it malformed.  A line that itself closes the
    array is parsed once more as the value of a field.  Of repeated fields the last one counts.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(line_col)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    closes = text.rlike(r"\}[ \t\r\n]*\]")
    single = F.variant_get(wrapped, "$[1]", "variant").isNull() & (
        ~closes | F.try_parse_json(F.concat(F.lit('{"line":'), text, F.lit("}"))).isNotNull())
    is_object = text.rlike(r"^[ \t\r\n]*\{")
    return lines.withColumn(V, F.when(is_object & single, F.variant_get(wrapped, "$[0]", "variant")))


def _path(field: str) -> str:
    return "$." + field


def kind(field: str) -> Column:
    """The JSON kind of a field: 'BIGINT', 'DOUBLE', 'DECIMAL(p,s)', 'STRING', 'BOOLEAN', 'VOID'
    (JSON null), 'OBJECT<...>', 'ARRAY<...>'; SQL null when the field is absent."""
    return F.schema_of_variant(F.variant_get(F.col(V), _path(field), "variant"))


def integer(field: str) -> Column:
    return F.when(kind(field) == "BIGINT", F.variant_get(F.col(V), _path(field), "bigint"))


def int32(field: str) -> Column:
    return F.when(kind(field) == "BIGINT", F.try_variant_get(F.col(V), _path(field), "int"))


def number(field: str) -> Column:
    k = kind(field)
    return F.when(k.isin("BIGINT", "DOUBLE") | k.startswith("DECIMAL"),
                  F.try_variant_get(F.col(V), _path(field), "double"))


def text(field: str) -> Column:
    return F.when(kind(field) == "STRING", F.variant_get(F.col(V), _path(field), "string"))


def timestamp(field: str) -> Column:
    """ISO-8601 UTC text as a timestamp; anything else is null."""
    s = text(field)
    return F.when(s.rlike(ISO_UTC), F.expr(f"try_cast(variant_get({V}, '{_path(field)}', 'string') AS TIMESTAMP)"))


def date(field: str) -> Column:
    s = text(field)
    return F.when(s.rlike(ISO_DATE), F.expr(f"try_cast(variant_get({V}, '{_path(field)}', 'string') AS DATE)"))


def string_array(field: str) -> Column:
    return F.when(kind(field).startswith("ARRAY"), F.try_variant_get(F.col(V), _path(field), "array<string>"))


@dataclass(frozen=True)
class RecordSpec:
    """How to read one kind of record: typed columns, key fields that must be integers, and the
    ordering field that decides which version of a key is newest."""
    source: str
    key: str
    key_fields: tuple[str, ...]
    columns: tuple[tuple[str, object], ...]
    newest_by: str

    def select(self) -> list[Column]:
        return [fn().alias(name) for name, fn in self.columns]


def validation_reason(spec: RecordSpec) -> Column:
    """'malformed', 'missing_key' or 'bad_key' (first failing key field decides); null if valid."""
    reason = F.when(F.col(V).isNull(), F.lit("malformed"))
    for f in spec.key_fields:
        k = kind(f)
        reason = reason.when(k.isNull() | (k == "VOID"), F.lit("missing_key")) \
                       .when(k != "BIGINT", F.lit("bad_key"))
    return reason


def split_valid(lines: DataFrame, spec: RecordSpec, line_col: str = "line"):
    """``(records, invalid)``: typed valid records (with the raw line) and invalid lines with
    their reason."""
    # Filters that need a row number stay above the parse; the planner would otherwise move them to
    # the scan and parse a line again for every mention of it.
    parsed = (parse_objects(lines, line_col).withColumn("_reason", validation_reason(spec))
              .withColumn("_row", F.monotonically_increasing_id()))
    records = parsed.where("_reason IS NULL AND _row >= 0").select(*spec.select(), F.col(line_col).alias("_line"))
    invalid = parsed.where("_reason IS NOT NULL AND _row >= 0").select(
        F.lit(spec.source).alias("source"), F.col(line_col).alias("line"), F.col("_reason").alias("reason"))
    return records, invalid


def newest_per_key(records: DataFrame, spec: RecordSpec, keep_line: bool = False) -> DataFrame:
    """One record per key: the latest ``newest_by`` (null earliest), ties to the greatest line.
    A hash aggregate with ``max_by``, so repeated keys are reduced map-side before the shuffle.
    With ``keep_line`` the deciding raw line stays in ``_line`` for later merges."""
    value_cols = [name for name, _ in spec.columns if name != spec.key] + (["_line"] if keep_line else [])
    order = F.struct(F.col(spec.newest_by).isNotNull(), F.col(spec.newest_by), F.col("_line"))
    best = F.max_by(F.struct(*value_cols), order)
    return records.groupBy(spec.key).agg(best.alias("_best")).select(spec.key, "_best.*")


def newest_valid(lines: DataFrame, spec: RecordSpec, line_col: str = "line", keep_line: bool = False) -> DataFrame:
    """``newest_per_key`` over the valid records of raw lines, in one aggregation.  Invalid lines
    take part with a null ordering value, which ``max_by`` skips, and keys left without a valid
    record are dropped after the aggregation; each line is therefore parsed once (a filter before
    the aggregation would be pushed into the scan and parse every line a second time)."""
    parsed = parse_objects(lines, line_col).select(
        *spec.select(), F.col(line_col).alias("_line"), validation_reason(spec).alias("_reason"))
    value_cols = [name for name, _ in spec.columns if name != spec.key] + (["_line"] if keep_line else [])
    order = F.when(F.col("_reason").isNull(),
                   F.struct(F.col(spec.newest_by).isNotNull(), F.col(spec.newest_by), F.col("_line")))
    return (parsed.groupBy(spec.key).agg(F.max_by(F.struct(*value_cols), order).alias("_best"))
            .where(F.col("_best").isNotNull()).select(spec.key, "_best.*"))


def invalid_lines(lines: DataFrame, spec: RecordSpec, line_col: str = "line") -> DataFrame:
    """``source, line, reason`` for every line that is not a valid record."""
    return split_valid(lines, spec, line_col)[1]


ADMISSION = RecordSpec(
    source="admission_json", key="student_id", key_fields=("student_id",), newest_by="updated_at",
    columns=(("student_id", lambda: integer("student_id")), ("name", lambda: text("name")),
             ("program", lambda: text("program")), ("admit_date", lambda: date("admit_date")),
             ("updated_at", lambda: timestamp("updated_at")), ("fees_paid", lambda: number("fees_paid")),
             ("email", lambda: text("contact.email")), ("phone", lambda: text("contact.phone")),
             ("city", lambda: text("city")), ("subjects", lambda: string_array("subjects"))))

EXAM = RecordSpec(
    source="exam_json", key="exam_id", key_fields=("exam_id", "student_id"), newest_by="taken_at",
    columns=(("exam_id", lambda: integer("exam_id")), ("student_id", lambda: integer("student_id")),
             ("subject", lambda: text("subject")), ("score", lambda: number("score")),
             ("taken_at", lambda: timestamp("taken_at")), ("attempt", lambda: int32("attempt"))))
