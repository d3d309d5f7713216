"""LIBSVM text to labelled sparse examples.

The input is a DataFrame of raw lines, one row per line of a file, with
columns `file`, `line_no` and `line` (as produced by `read_text_lines`, or
any table of that shape). Parsing and validation are Spark SQL expressions,
so the scan, split and casts stay in the JVM.

Rules:

* A line that is empty after trimming white space is blank and skipped.
* Tokens are separated by one or more spaces. A line is valid when its
  first token is a decimal label in [0, 1] and every other token is
  `J:X` with `J` a non-negative integer and `X` a finite decimal number.
* Invalid lines go to the quarantine with the first failing reason:
  `bad_label`, then `label_range`, then `bad_token`.
* Examples keep their entries in line order; a repeated id is kept twice,
  and every consumer adds the values up.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparselane.functions.numeric import DECIMAL, NON_NEGATIVE_INTEGER
from sparselane.numbering import in_order, number_rows

FEATURE_TYPE = T.ArrayType(
    T.StructType([T.StructField("j", T.LongType()), T.StructField("x", T.DoubleType())])
)

# \z is the very end; $ would also match before a carriage return there.
_LABEL_PATTERN = rf"^{DECIMAL}\z"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files (plain or gzipped) under `path` as (file, line_no, line).

    Files are split by size as usual. Inside one split Spark's
    `monotonically_increasing_id` is consecutive, so a line's number is the
    count of lines in earlier splits of its file, plus its distance from
    the first id of its own split, plus one. The per-split table is small
    (one row per split) and is joined back by split. `file` is the path
    relative to `path`. Both passes must see the same split plan, which
    holds for a fixed file listing.
    """
    root = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", path.rstrip("/"))
    # file_path is encoded as in a URL, but for the plus sign
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    raw = spark.read.text(path).select(
        decoded.alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("_id"),
        F.regexp_replace(F.col("value"), "\r$", "").alias("line"),
    )
    splits = raw.groupBy("path", "split_start").agg(
        F.min("_id").alias("_first"), F.count("*").alias("_n")
    )
    earlier = Window.partitionBy("path").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = raw.join(splits, ["path", "split_start"])
    relative = F.substring("path", F.instr("path", F.lit(root)) + len(root), F.length("path"))
    return numbered.select(
        F.regexp_replace(relative, "^/+", "").alias("file"),
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def is_blank(line: Column) -> Column:
    """True for a line that is empty after trimming white space."""
    return line.rlike(r"^\s*$")


# A valid entry with the spaces before it: the id, a colon and a decimal
# value, followed by a space or the end of the line.
_ENTRY = rf"(?:^| +){NON_NEGATIVE_INTEGER}:{DECIMAL}(?= |\z)"


def parse_libsvm(lines: DataFrame) -> DataFrame:
    """Validate and parse every non-blank line.

    Returns file, line_no, line, reason, label and features; reason is null
    for a valid line, and label and features are null for an invalid one.

    Every step is a code-generated Spark expression, with no per-token
    lambda: the entries are checked by deleting every well-formed entry
    and testing that nothing but spaces is left, then ids and values are
    pulled out with two regex extractions and cast as whole arrays. An id
    beyond 64 bits or a value beyond the double range fails its cast and
    makes the line a bad token.
    """
    text = F.trim(F.col("line"))
    gap = F.instr(text, " ")
    head = F.when(gap > 0, F.substring_index(text, " ", 1)).otherwise(text)
    rest = F.when(gap > 0, F.expr("substr(trim(line), instr(trim(line), ' ') + 1)")).otherwise(F.lit(""))
    staged = lines.filter(~is_blank(F.col("line"))).select(
        "file", "line_no", "line", head.alias("_head"), rest.alias("_rest")
    )
    label = F.col("_head").try_cast("double")
    ids = F.regexp_extract_all(F.col("_rest"), F.lit(r"(?:^| )([0-9]+):"), 1).try_cast("array<bigint>")
    values = F.regexp_extract_all(F.col("_rest"), F.lit(r":(\S+)"), 1).try_cast("array<double>")
    leftover = F.regexp_replace(F.col("_rest"), _ENTRY, "")
    numbers_fit = (
        (F.size(F.array_compact(F.col("_ids"))) == F.size(F.col("_ids")))
        & (F.size(F.array_compact(F.col("_values"))) == F.size(F.col("_values")))
        & ~F.array_contains(F.col("_values"), F.lit(float("inf")))
        & ~F.array_contains(F.col("_values"), F.lit(float("-inf")))
    )
    reason = (
        F.when(~F.col("_head").rlike(_LABEL_PATTERN), F.lit("bad_label"))
        .when((label < 0.0) | (label > 1.0), F.lit("label_range"))
        .when(~leftover.rlike(r"^ *\z"), F.lit("bad_token"))
        .when(~F.coalesce(numbers_fit, F.lit(False)), F.lit("bad_token"))
    )
    valid = F.col("reason").isNull()
    features = F.arrays_zip(F.col("_ids"), F.col("_values")).cast(FEATURE_TYPE)
    parsed = F.struct(
        F.col("reason"),
        F.when(valid, label).alias("label"),
        F.when(valid, features).alias("features"),
    )
    # Emitting the parsed fields through a one-row generator keeps them
    # computed once: filters on `reason` stay above the generator instead
    # of being pushed below it with the regular expressions copied in.
    return (
        staged.withColumn("_ids", ids)
        .withColumn("_values", values)
        .withColumn("reason", reason)
        .select("file", "line_no", "line", F.inline(F.array(parsed)))
    )


def valid_examples(parsed: DataFrame) -> DataFrame:
    """The examples (file, line_no, label, features) of parsed lines."""
    return parsed.filter(F.col("reason").isNull()).select("file", "line_no", "label", "features")


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """The parsed lines that fail validation: file, line_no, line, reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")


def examples_unnumbered(lines: DataFrame) -> DataFrame:
    """Valid examples as (file, line_no, label, features), without row numbers.

    Training and statistics need no row number, so they skip the numbering
    shuffle and use this form.
    """
    return valid_examples(parse_libsvm(lines))


def quarantine_libsvm(lines: DataFrame) -> DataFrame:
    """Non-blank lines that fail validation: file, line_no, line, reason."""
    return invalid_lines(parse_libsvm(lines))


def read_libsvm_rows(lines: DataFrame) -> DataFrame:
    """Valid examples numbered 0..n-1 in order of file name and line number.

    Returns i, file, line_no, label and features. The lines are sorted before
    they are parsed, so that each is parsed once, and the examples are stored.
    """
    return number_rows(examples_unnumbered(in_order(lines, "file", "line_no")))


def with_row_index(lines: DataFrame) -> DataFrame:
    """Non-blank lines numbered 0..n-1 by file name and line number."""
    kept = lines.filter(~is_blank(F.col("line"))).select("file", "line_no", "line")
    return number_rows(in_order(kept, "file", "line_no"))


def to_coo(examples: DataFrame) -> DataFrame:
    """One (i, j, x) row per stored entry; label-only examples give none."""
    return examples.select("i", F.inline("features"))


def to_label_vector(examples: DataFrame) -> DataFrame:
    """Labels as a keyed vector (id, value)."""
    return examples.select(F.col("i").alias("id"), F.col("label").alias("value"))


def max_feature_id(examples: DataFrame) -> int | None:
    """Largest written feature id over every entry, or None without entries."""
    row = examples.select(F.max(F.array_max(F.col("features.j"))).alias("m")).first()
    return None if row is None or row["m"] is None else int(row["m"])


def _zero_based_index(entry: Column) -> Column:
    """The index of an entry; id 0 has none and makes the job fail."""
    missing = F.raise_error(F.lit("feature id 0 has no 0-based index"))
    return F.when(entry["j"] < 1, missing).otherwise((entry["j"] - 1).cast("int"))


def to_zero_based(examples: DataFrame) -> DataFrame:
    """Parallel 0-based index (int) and value arrays plus the shared width.

    A feature id of 0 would become -1 and an id beyond 32 bits cannot be an
    int index; both make the job fail.
    """
    m = max_feature_id(examples)
    width = 1 if m is None else m  # largest shifted index (m - 1) plus one
    return examples.select(
        "i",
        "label",
        F.transform("features", _zero_based_index).alias("indices"),
        F.col("features.x").alias("values"),
        F.lit(width).cast("int").alias("width"),
    )


def add_bias(examples: DataFrame) -> DataFrame:
    """Append the constant bias entry (0, 1.0) to every example.

    An example that already uses id 0 would share the bias weight, so it
    makes the job fail.
    """
    clash = F.exists(F.col("features"), lambda e: e["j"] == 0)
    indices = F.concat(F.col("features.j"), F.array(F.lit(0).cast("bigint")))
    checked = F.when(
        clash, F.raise_error(F.lit("feature id 0 is reserved for the bias"))
    ).otherwise(indices)
    return examples.select(
        "i",
        "label",
        checked.alias("indices"),
        F.concat(F.col("features.x"), F.array(F.lit(1.0))).alias("values"),
    )


def merged_sorted_entries(features: Column) -> Column:
    """Entries sorted by id with repeated ids merged by adding their values."""
    ordered = F.array_sort(features)
    merge = F.aggregate(
        ordered,
        F.array().cast(FEATURE_TYPE),
        lambda acc, e: F.when(
            (F.size(acc) > 0) & (F.element_at(acc, -1)["j"] == e["j"]),
            F.concat(
                F.slice(acc, 1, F.size(acc) - 1),
                F.array(
                    F.struct(
                        e["j"].alias("j"),
                        (F.element_at(acc, -1)["x"] + e["x"]).alias("x"),
                    )
                ),
            ),
        ).otherwise(F.concat(acc, F.array(e))),
    )
    has_repeat = F.size(F.array_distinct(features["j"])) < F.size(features)
    return F.when(has_repeat, merge).otherwise(ordered)


VECTOR_STRUCT = T.StructType(
    [
        T.StructField("type", T.ByteType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("indices", T.ArrayType(T.IntegerType())),
        T.StructField("values", T.ArrayType(T.DoubleType())),
    ]
)


def to_ml_frame(examples: DataFrame, size: int | None = None, keep: tuple[Column, ...] = ()) -> DataFrame:
    """Fixed-width sparse vectors in stored form: i, label, features.

    features is struct<type, size, indices, values>: type 0 (sparse), size
    the largest written id, each entry at written id minus 1, indices
    strictly ascending and repeated ids merged. Feature id 0 makes the job
    fail. Examples without row numbers give (label, features). `keep` names further
    columns of the examples to carry along.
    """
    if size is None:
        m = max_feature_id(examples)
        size = 0 if m is None else m
    entries = merged_sorted_entries(F.col("features"))
    vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(size).cast("int").alias("size"),
        F.transform(entries, _zero_based_index).alias("indices"),
        entries["x"].alias("values"),
    )
    return examples.select(*[c for c in ("i", "label") if c in examples.columns], *keep, vector.alias("features"))


def write_libsvm(examples: DataFrame, folder: str, compression: str = "none") -> None:
    """Write (label, features) as text lines `label j:x j:x ...`, which read back to the same numbers."""
    entries = F.transform("features", lambda e: F.concat(e["j"].cast("string"), F.lit(":"), e["x"].cast("string")))
    examples.select(F.concat_ws(" ", F.col("label").cast("string"), entries)).write.text(folder, compression=compression)
