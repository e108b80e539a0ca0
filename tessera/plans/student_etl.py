"""Student batch ETL over JSON-lines files: typed master and exam records, quarantine of lines
that cannot be loaded, schema inference, the staged master and the published exam documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.loads import LoadLog
from tessera.session import fresh_run_dir
from tessera.sources.json_records import ADMISSION, EXAM, invalid_lines, newest_per_key, newest_valid
from tessera.sources.json_schema import infer_schema, schema_rows
from tessera.operators.sql import sql_transform
from tessera.sources.sinks import quarantine, sink_documents, sink_parquet
from tessera.sources.tables import read_table, scan_text
from tessera.streaming.exam_ingest import current_exams, start_exam_ingest

DOCUMENT_DATABASE = "university"
DOCUMENT_COLLECTION = "dsresult"


def _lines(spark, data_dir, table, files=None):
    """Lines of a table, or of JSON-lines files where ``files`` names some."""
    if files:
        return scan_text(spark, files).withColumnRenamed("value", "line")
    return read_table(spark, data_dir, table).select("line")


def admission_records(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                      files: str | None = None) -> DataFrame:
    """Valid admission records, newest per student; invalid lines quarantined under ``run_dir``."""
    lines = _lines(spark, data_dir, "admission_json", files)
    if run_dir:
        quarantine(invalid_lines(lines, ADMISSION), run_dir, "admission_json")
    return newest_valid(lines, ADMISSION)


def exam_records(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                 files: str | None = None) -> DataFrame:
    lines = _lines(spark, data_dir, "exam_json", files)
    if run_dir:
        quarantine(invalid_lines(lines, EXAM), run_dir, "exam_json")
    return newest_valid(lines, EXAM)


def admission_master_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed student master, one row per student (newest re-sent version), staged to Parquet."""
    run = fresh_run_dir(spark, "admission_master")
    sink_parquet(admission_records(spark, data_dir, run), f"{run}/master")
    return spark.read.parquet(f"{run}/master")


def exam_records_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed exam results, one row per exam id, repeats removed; invalid lines quarantined."""
    return exam_records(spark, data_dir, fresh_run_dir(spark, "exam_records"))


def json_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid line of both files with its reason: malformed, missing_key or bad_key."""
    return (invalid_lines(_lines(spark, data_dir, "admission_json"), ADMISSION)
            .unionByName(invalid_lines(_lines(spark, data_dir, "exam_json"), EXAM)))


def admission_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inferred type of every top-level field of the admission lines, in Spark DDL form."""
    schema = infer_schema(_lines(spark, data_dir, "admission_json"))
    return spark.createDataFrame(schema_rows(schema), "field string, type string")


def student_exam_etl(spark: SparkSession, data_dir: str, document_uri: str | None = None,
                     document_format: str = "json") -> DataFrame:
    """Stage the master as Parquet, join exam results to it (inner, on student id) and publish one
    document per exam to the ``dsresult`` collection; a rerun replaces documents by exam id."""
    run = fresh_run_dir(spark, "student_exam_etl")
    sink_parquet(admission_records(spark, data_dir, run), f"{run}/staged_master")
    master = spark.read.parquet(f"{run}/staged_master").select("student_id", "name", "program", "city")
    exams = exam_records(spark, data_dir, run)
    joined = exams.join(master, "student_id", "inner").select(
        "exam_id", "student_id", "subject", "score", "taken_at", "attempt", "name", "program", "city")
    # the joined rows are staged once; publishing and the returned frame both read the stage
    sink_parquet(joined, f"{run}/exam_results")
    staged = spark.read.parquet(f"{run}/exam_results")
    sink_documents(staged, document_uri or f"{run}/documents", DOCUMENT_DATABASE, DOCUMENT_COLLECTION, "exam_id",
                   document_format)
    return staged


MASTER_SQL = "SELECT student_id, program FROM admissionmaster WHERE fees_paid > 0"
RESULT_SQL = """
SELECT m.program, e.subject, COUNT(*) AS exams, COUNT(e.score) AS scored, AVG(e.score) AS mean_score
FROM studentmaster m JOIN exammaster e ON m.student_id = e.student_id
GROUP BY m.program, e.subject
"""


def student_sql_etl(spark: SparkSession, data_dir: str, master_sql: str = MASTER_SQL, result_sql: str = RESULT_SQL,
                    document_uri: str | None = None, document_format: str = "json",
                    admission_files: str | None = None, exam_files: str | None = None) -> DataFrame:
    """The batch job with the caller's SQL: one statement over ``admissionmaster``, whose result is
    staged as ``studentmaster``, and one that joins it to ``exammaster``.  Every result row becomes a
    document; nothing is published if a statement fails.  The inputs may be given as JSON-lines
    files instead of tables."""
    run = fresh_run_dir(spark, "student_sql_etl")
    master = sql_transform(spark, master_sql, admissionmaster=admission_records(spark, data_dir, run, admission_files))
    sink_parquet(master, f"{run}/student_master")
    result = sql_transform(spark, result_sql, studentmaster=spark.read.parquet(f"{run}/student_master"),
                           exammaster=exam_records(spark, data_dir, run, exam_files))
    sink_parquet(result, f"{run}/result")
    staged = spark.read.parquet(f"{run}/result")
    documents = staged.withColumn("document_id", F.sha2(F.to_json(F.struct(*staged.columns)), 256))
    sink_documents(documents, document_uri or f"{run}/documents", DOCUMENT_DATABASE, DOCUMENT_COLLECTION, "document_id",
                   document_format)
    return staged


class AdmissionMasterMerge:
    """Upserts batches of admission lines into the staged master by student id; the stored row
    is replaced only by a later ``updated_at`` (null earliest; ties to the greater line).  Each merge
    writes a new version of the master and then records it in the batch log, so a rerun of a batch
    or a restart after a stop leaves the master unchanged."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log = LoadLog(spark, f"{root}/state/master")

    def current_path(self) -> str | None:
        last = self.log.last_committed()
        return last["path"] if last else None

    def merge(self, lines: DataFrame, batch_name: str) -> None:
        quarantine(invalid_lines(lines, ADMISSION), self.root, "admission_json", batch_name)
        incoming = newest_valid(lines, ADMISSION, keep_line=True)
        current = self.current_path()
        if current:
            incoming = incoming.unionByName(self.spark.read.parquet(current))
        merged = newest_per_key(incoming, ADMISSION, keep_line=True)
        entry = self.log.begin(self.log.next_batch_no(), path="", source=batch_name)
        path = f"{self.root}/master/v{entry['batch']}"
        sink_parquet(merged, path)
        self.log.commit({**entry, "path": path})

    def master(self) -> DataFrame:
        return self.spark.read.parquet(self.current_path()).drop("_line")


def admission_master_merge(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Merge the admission file into the master in ``batches`` hash-defined batches (any split
    gives the same master)."""
    job = AdmissionMasterMerge(spark, fresh_run_dir(spark, "admission_master_merge"))
    lines = _lines(spark, data_dir, "admission_json")
    for b in range(batches):
        job.merge(lines.where(F.pmod(F.xxhash64("line"), F.lit(batches)) == b), f"part-{b}")
    return job.master()


def exam_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exam files as a stream into the typed table, upserting by exam id."""
    run = fresh_run_dir(spark, "exam_stream_ingest")
    q = start_exam_ingest(spark, f"{data_dir.rstrip('/')}/exam_json*.parquet", f"{run}/checkpoint",
                          f"{run}/exams", f"{run}/quarantine")
    q.awaitTermination()
    return current_exams(spark, f"{run}/exams").drop("_line")


# ---- reference SQL (DuckDB) ----------------------------------------------------------------------

def _sql_field(kind_sql: str, path: str, cast: str) -> str:
    return f"CASE WHEN json_type(j, '{path}') IN ({kind_sql}) THEN TRY_CAST(json_extract_string(j, '{path}') AS {cast}) END"


_INT = "'UBIGINT', 'BIGINT'"
_NUM = "'UBIGINT', 'BIGINT', 'DOUBLE'"
_STR = "'VARCHAR'"


def _sql_text(path):
    return f"CASE WHEN json_type(j, '{path}') = 'VARCHAR' THEN json_extract_string(j, '{path}') END"


def _sql_ts(path):
    s = _sql_text(path)
    return (f"CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]00:?00)') "
            f"THEN CAST(TRY_CAST({s} AS TIMESTAMPTZ) AS TIMESTAMP) END")


def _sql_date(path):
    s = _sql_text(path)
    return f"CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({s} AS DATE) END"


_SQL_PARSED = "SELECT line, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j FROM {table}"


def _sql_reason(keys):
    parts = ["WHEN j IS NULL THEN 'malformed'"]
    for k in keys:
        parts.append(f"WHEN json_type(j, '$.{k}') IS NULL OR json_type(j, '$.{k}') = 'NULL' THEN 'missing_key'")
        parts.append(f"WHEN json_type(j, '$.{k}') NOT IN ({_INT}) THEN 'bad_key'")
    return "CASE " + " ".join(parts) + " END"


ADMISSION_MASTER_LATEST_SQL = f"""
WITH p AS ({_SQL_PARSED.format(table='admission_json')}),
r AS (SELECT line, TRY_CAST(json_extract_string(j, '$.student_id') AS BIGINT) AS student_id,
  {_sql_text('$.name')} AS name, {_sql_text('$.program')} AS program, {_sql_date('$.admit_date')} AS admit_date,
  {_sql_ts('$.updated_at')} AS updated_at, {_sql_field(_NUM, '$.fees_paid', 'DOUBLE')} AS fees_paid,
  {_sql_text('$.contact.email')} AS email, {_sql_text('$.contact.phone')} AS phone, {_sql_text('$.city')} AS city,
  CASE WHEN json_type(j, '$.subjects') = 'ARRAY' THEN CAST(json_extract(j, '$.subjects') AS VARCHAR[]) END AS subjects
  FROM p WHEN_VALID)
SELECT student_id, name, program, admit_date, updated_at, fees_paid, email, phone, city, subjects FROM r
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY updated_at DESC NULLS LAST, line DESC) = 1
""".replace("WHEN_VALID", f"WHERE {_sql_reason(['student_id'])} IS NULL")

EXAM_RECORDS_TYPED_SQL = f"""
WITH p AS ({_SQL_PARSED.format(table='exam_json')}),
r AS (SELECT line, TRY_CAST(json_extract_string(j, '$.exam_id') AS BIGINT) AS exam_id,
  TRY_CAST(json_extract_string(j, '$.student_id') AS BIGINT) AS student_id, {_sql_text('$.subject')} AS subject,
  {_sql_field(_NUM, '$.score', 'DOUBLE')} AS score, {_sql_ts('$.taken_at')} AS taken_at,
  {_sql_field(_INT, '$.attempt', 'INT')} AS attempt
  FROM p WHERE {_sql_reason(['exam_id', 'student_id'])} IS NULL)
SELECT exam_id, student_id, subject, score, taken_at, attempt FROM r
QUALIFY row_number() OVER (PARTITION BY exam_id ORDER BY taken_at DESC NULLS LAST, line DESC) = 1
"""

JSON_LINE_VALIDATION_SQL = f"""
SELECT 'admission_json' AS source, line, {_sql_reason(['student_id'])} AS reason
FROM ({_SQL_PARSED.format(table='admission_json')}) WHERE reason IS NOT NULL
UNION ALL
SELECT 'exam_json' AS source, line, {_sql_reason(['exam_id', 'student_id'])} AS reason
FROM ({_SQL_PARSED.format(table='exam_json')}) WHERE reason IS NOT NULL
"""

STUDENT_EXAM_ETL_SQL = f"""
WITH m AS ({ADMISSION_MASTER_LATEST_SQL}), e AS ({EXAM_RECORDS_TYPED_SQL})
SELECT e.exam_id, e.student_id, e.subject, e.score, e.taken_at, e.attempt, m.name, m.program, m.city
FROM e JOIN m ON e.student_id = m.student_id
"""
