"""Jobs that turn raw LIBSVM and tab-separated lines into tables.

Each function takes the session and the folder holding the input tables
(`svm_lines`, `tsv_lines`, `weights`) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselane.numbering import in_order, number_rows
from sparselane.operators.features import feature_dictionary, with_new_ids
from sparselane.session import new_folder, read_table
from sparselane.sources import files, libsvm, tsv


def svm_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "svm_lines", spread=True).select("file", "line_no", "line")


def tsv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tsv_lines", spread=True).select("file", "line_no", "line")


def examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid examples without row numbers (label, features, file, line_no)."""
    return libsvm.examples_unnumbered(svm_lines(spark, tables_dir))


def parsed_lines(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """All non-blank LIBSVM lines, parsed once into `folder`; only invalid ones keep their text."""
    parsed = libsvm.parse_libsvm(svm_lines(spark, tables_dir))
    parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))).write.parquet(folder)
    return spark.read.parquet(folder)


def load_folder(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """(file, line_no, label, features) of all LIBSVM files below `path`, plain and gzipped.

    Writes the `examples` and the `quarantine` of invalid lines below `folder`.
    """
    folder = folder or new_folder(spark, "loaded-folder")
    files.register(spark)
    libsvm.parse_libsvm(spark.read.format(files.FORMAT).load(path)).write.parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")
    libsvm.invalid_lines(parsed).write.parquet(f"{folder}/quarantine")
    libsvm.valid_examples(parsed).write.parquet(f"{folder}/examples")
    return spark.read.parquet(f"{folder}/examples")


def libsvm_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered examples: i, file, line_no, label, features."""
    return libsvm.read_libsvm_rows(read_table(spark, tables_dir, "svm_lines"))


def libsvm_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid non-blank LIBSVM lines with their first failing reason."""
    return libsvm.quarantine_libsvm(svm_lines(spark, tables_dir))


def numbered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank lines numbered densely by file name and line number."""
    return libsvm.with_row_index(read_table(spark, tables_dir, "svm_lines"))


def zero_based_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parallel 0-based index and value arrays plus the shared width."""
    return libsvm.to_zero_based(libsvm_rows(spark, tables_dir))


def coo_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (i, j, x) row per stored entry of the examples."""
    return libsvm.to_coo(libsvm_rows(spark, tables_dir))


def bias_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples with the bias entry (0, 1.0) appended, as index and value arrays."""
    return libsvm.add_bias(libsvm_rows(spark, tables_dir))


def ml_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples as fixed-width sparse vectors in stored form."""
    return libsvm.to_ml_frame(libsvm_rows(spark, tables_dir))


def label_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of all examples as (id, value)."""
    return libsvm.to_label_vector(libsvm_rows(spark, tables_dir))


def matrix_cells_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid cells of the `matrix/` TSV lines."""
    return tsv.read_matrix_lines(tsv_lines(spark, tables_dir))


def vector_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows of the `vector/` TSV lines."""
    return tsv.read_vector_lines(tsv_lines(spark, tables_dir))


def tsv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid matrix and vector lines with their reason."""
    return tsv.quarantine_tsv(tsv_lines(spark, tables_dir))


def weights_tsv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the weight vector as TSV part files into a new folder and read it back."""
    folder = new_folder(spark, "weights-tsv")
    weights = read_table(spark, tables_dir, "weights")
    tsv.write_vector_tsv(weights, folder, id_col="j", value_col="w")
    return tsv.read_vector_tsv(spark, folder)


def ingest_to(spark: SparkSession, lines: DataFrame, examples_path: str, quarantine_path: str) -> DataFrame:
    """Parse all lines once into an examples table and a quarantine table.

    Parsing runs once: the parsed lines are cached and both tables are
    written from them. Both writes overwrite, so a rerun on the same input
    replaces the tables with identical content instead of appending.
    Returns the examples table as read back.
    """
    parsed = libsvm.parse_libsvm(in_order(lines, "file", "line_no")).persist()
    try:
        valid = parsed.filter("reason is null").select("file", "line_no", "label", "features")
        number_rows(valid).write.mode("overwrite").parquet(examples_path)
        parsed.filter("reason is not null").select("file", "line_no", "line", "reason").write.mode(
            "overwrite"
        ).parquet(quarantine_path)
    finally:
        parsed.unpersist()
    return spark.read.parquet(examples_path)


def ingest_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch ingest of svm_lines into stored examples and quarantine tables."""
    root = new_folder(spark, "ingest")
    return ingest_to(spark, svm_lines(spark, tables_dir), f"{root}/examples", f"{root}/quarantine")


def compact_examples(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """(i, label, features) with the ids in use renumbered from 1, most frequent first.

    Writes `examples`, the `dictionary` (j, new_j), the examples as LIBSVM
    text (`libsvm`) and the `quarantine` of invalid lines below `folder`.
    """
    folder = folder or new_folder(spark, "compact-features")
    rows = libsvm_rows(spark, tables_dir)
    feature_dictionary(rows).write.parquet(f"{folder}/dictionary")
    with_new_ids(rows, spark.read.parquet(f"{folder}/dictionary")).write.parquet(f"{folder}/examples")
    examples = spark.read.parquet(f"{folder}/examples")
    libsvm.write_libsvm(examples, f"{folder}/libsvm")
    libsvm_quarantine(spark, tables_dir).write.parquet(f"{folder}/quarantine")
    return examples


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The same rules stated in DuckDB SQL over tables named after the inputs;
# tests compare each query with its statement.

_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

PARSED_LIBSVM_SQL = f"""
SELECT file, line_no, line, tokens,
  CASE
    WHEN NOT regexp_full_match(tokens[1], '{_DEC}') THEN 'bad_label'
    WHEN TRY_CAST(tokens[1] AS DOUBLE) < 0 OR TRY_CAST(tokens[1] AS DOUBLE) > 1 THEN 'label_range'
    WHEN len(list_filter(tokens[2:], lambda t: NOT coalesce(
        regexp_full_match(t, '[0-9]+:{_DEC}')
        AND TRY_CAST(split_part(t, ':', 1) AS BIGINT) IS NOT NULL
        AND isfinite(TRY_CAST(split_part(t, ':', 2) AS DOUBLE)), false))) > 0 THEN 'bad_token'
  END AS reason
FROM (
  SELECT file, line_no, line, string_split_regex(trim(line, ' '), ' +') AS tokens
  FROM svm_lines
  WHERE NOT regexp_full_match(line, '\\s*')
)
"""

LIBSVM_ROWS_SQL = f"""
SELECT (row_number() OVER (ORDER BY file, line_no) - 1)::BIGINT AS i, file, line_no,
  TRY_CAST(tokens[1] AS DOUBLE) AS label,
  list_transform(tokens[2:], lambda t: struct_pack(
    j := TRY_CAST(split_part(t, ':', 1) AS BIGINT),
    x := TRY_CAST(split_part(t, ':', 2) AS DOUBLE))) AS features
FROM ({PARSED_LIBSVM_SQL}) WHERE reason IS NULL
"""

LIBSVM_QUARANTINE_SQL = f"""
SELECT file, line_no, line, reason FROM ({PARSED_LIBSVM_SQL}) WHERE reason IS NOT NULL
"""

NUMBERED_LINES_SQL = r"""
SELECT (row_number() OVER (ORDER BY file, line_no) - 1)::BIGINT AS i, file, line_no, line
FROM svm_lines WHERE NOT regexp_full_match(line, '\s*')
"""

LABEL_VECTOR_SQL = f"SELECT i AS id, label AS value FROM ({LIBSVM_ROWS_SQL})"

COO_EXAMPLES_SQL = f"""
SELECT i, e.j AS j, e.x AS x FROM (SELECT i, unnest(features) AS e FROM ({LIBSVM_ROWS_SQL}))
"""

_TSV_PARSED_SQL = r"""
SELECT file, line_no, line, kind, fields,
  CASE WHEN len(fields) <> CASE kind WHEN 'matrix' THEN 3 ELSE 2 END THEN 'field_count'
       WHEN NOT coalesce(regexp_full_match(fields[1], '[+-]?[0-9]+')
                AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL, false)
         OR (kind = 'matrix' AND NOT coalesce(regexp_full_match(fields[2], '[+-]?[0-9]+')
                AND TRY_CAST(fields[2] AS BIGINT) IS NOT NULL, false))
         OR NOT coalesce(regexp_full_match(fields[len(fields)], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(fields[len(fields)] AS DOUBLE)), false) THEN 'bad_number'
  END AS reason
FROM (
  SELECT file, line_no, line,
    CASE WHEN starts_with(file, 'matrix/') THEN 'matrix' WHEN starts_with(file, 'vector/') THEN 'vector' END AS kind,
    string_split(line, chr(9)) AS fields
  FROM tsv_lines
  WHERE NOT regexp_full_match(line, '\s*')
)
WHERE kind IS NOT NULL AND NOT (kind = 'matrix' AND trim(line) = 'i' || chr(9) || 'j' || chr(9) || 'x')
"""

MATRIX_LINES_SQL = f"""
SELECT CAST(fields[1] AS BIGINT) AS i, CAST(fields[2] AS BIGINT) AS j, CAST(fields[3] AS DOUBLE) AS x
FROM ({_TSV_PARSED_SQL}) WHERE kind = 'matrix' AND reason IS NULL
"""

VECTOR_LINES_SQL = f"""
SELECT CAST(fields[1] AS BIGINT) AS id, CAST(fields[2] AS DOUBLE) AS value
FROM ({_TSV_PARSED_SQL}) WHERE kind = 'vector' AND reason IS NULL
"""

TSV_QUARANTINE_SQL = f"""
SELECT file, line_no, line, reason FROM ({_TSV_PARSED_SQL}) WHERE reason IS NOT NULL
"""

WEIGHTS_TSV_SQL = "SELECT j AS id, w AS value FROM weights"

COMPACT_EXAMPLES_SQL = f"""
WITH examples AS MATERIALIZED ({LIBSVM_ROWS_SQL}),
entries AS (SELECT i, e.j AS j, e.x AS x FROM (SELECT i, unnest(features) AS e FROM examples)),
dictionary AS (
  SELECT j, row_number() OVER (ORDER BY count(DISTINCT i) DESC, j) AS new_j FROM entries GROUP BY j
),
merged AS (SELECT i, new_j, sum(x) AS x FROM entries JOIN dictionary USING (j) GROUP BY i, new_j),
lists AS (SELECT i, list(struct_pack(j := new_j, x := x) ORDER BY new_j) AS features FROM merged GROUP BY i)
SELECT i, label, coalesce(lists.features, []) AS features FROM examples LEFT JOIN lists USING (i)
"""
