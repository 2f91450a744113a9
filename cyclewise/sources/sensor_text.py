"""Raw sensor text files, one row per physical line, parsed with fixed rules.

Landed files are ``train_*`` and ``test_*`` (26 whitespace-separated tokens
per line: unit, cycle, 3 settings, 21 sensors; units are local to a file) and
``RUL_*`` (one true remaining life per line; the k-th value belongs to unit k
of the matching test file). Lines are cleaned of one leading byte-order mark
and trailing carriage returns and split on runs of spaces and tabs. Lines
that cannot be parsed are reported by ``quarantine_sensor_lines`` with a
reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclewise.columns import MEASUREMENTS

INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TOKENS_PER_LINE = 26


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all text files in a folder, with their file and a line_no that orders them within it."""
    files = spark.read.text(path)
    if not any(f.rsplit("/", 1)[-1].startswith("train_") for f in files.inputFiles()):
        raise ValueError(f"no train file in {path}")
    # a large file is read in blocks, each by one task from its first line to its last
    position = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    return files.select(F.col("_metadata.file_path").alias("file_name"), position.alias("line_no"), F.col("value").alias("line"))


def base_name(file_name: Column) -> Column:
    """The part of a file name after the last slash."""
    return F.regexp_extract(file_name, r"([^/]*)$", 1)


def file_kind(file_name: Column) -> Column:
    """train, test, RUL, or NULL for any other file."""
    base = base_name(file_name)
    return (
        F.when(base.startswith("train_"), "train")
        .when(base.startswith("test_"), "test")
        .when(base.startswith("RUL_"), "RUL")
    )


def cleaned(line: Column) -> Column:
    """A line without one leading byte-order mark and trailing carriage returns."""
    no_bom = F.regexp_replace(line, "^\ufeff", "")
    return F.regexp_replace(no_bom, "\r+$", "")


def tokens(line: Column) -> Column:
    """The runs of characters between spaces and tabs of a cleaned line."""
    return F.regexp_extract_all(cleaned(line), F.lit(r"[^ \t]+"), 0)


def decimal_value(token: Column) -> Column:
    """The token as a double, NULL unless it is a finite decimal number."""
    value = token.try_cast("double")
    return F.when(token.rlike(DECIMAL) & (F.abs(value) < float("inf")), value)


def tokenized(lines: DataFrame) -> DataFrame:
    """Lines with their file kind and tokens."""
    return lines.select(
        "file_name", "line_no", "line", file_kind(F.col("file_name")).alias("kind"), tokens(F.col("line")).alias("tok")
    )


def _is_data(tok: Column) -> Column:
    return (
        (F.size(tok) == TOKENS_PER_LINE)
        & F.get(tok, 0).rlike(INTEGER)
        & F.get(tok, 1).rlike(INTEGER)
    )


def parse_sensor_lines(lines: DataFrame) -> DataFrame:
    """Typed 26-column readings from the data lines of train and test files."""
    t = tokenized(lines).where(F.col("kind").isin("train", "test"))
    tok = F.col("tok")
    values = [decimal_value(F.get(tok, i + 2)).alias(c) for i, c in enumerate(MEASUREMENTS)]
    return t.where(_is_data(tok)).select(
        "file_name",
        "line_no",
        F.col("kind").alias("split"),
        F.get(tok, 0).try_cast("int").alias("unit_number"),
        F.get(tok, 1).try_cast("int").alias("time_cycles"),
        *values,
    )


def truth_text(line: Column) -> Column:
    """A RUL line trimmed of byte-order mark, carriage returns, spaces and tabs."""
    return F.regexp_replace(line, "^[\ufeff \t\r]+|[ \t\r]+$", "")


def read_rul_truth(lines: DataFrame) -> DataFrame:
    """True RUL per test unit, the unit being the value's position in its file.

    Positions are counted per file over non-empty lines. A RUL file has one
    line per test unit, so the per-file window stays small.
    """
    rul = lines.where(file_kind(F.col("file_name")) == "RUL").select(
        "file_name", "line_no", truth_text(F.col("line")).alias("text")
    )
    rul = rul.where(F.col("text") != "")
    pos = F.row_number().over(Window.partitionBy("file_name").orderBy("line_no"))
    numbered = rul.select("file_name", "text", pos.cast("int").alias("unit_number"))
    test_file = F.regexp_replace("file_name", r"(^|/)RUL_([^/]*)$", "$1test_$2")
    return numbered.where(F.col("text").rlike(INTEGER)).select(
        "file_name",
        test_file.alias("test_file"),
        "unit_number",
        F.col("text").try_cast("int").alias("true_rul"),
    )


def quarantine_sensor_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line that the two parsers do not accept, with a reason."""
    t = tokenized(lines)
    tok, kind = F.col("tok"), F.col("kind")
    reason = (
        F.when(F.size(tok) == 0, None)
        .when(kind.isin("train", "test") & (F.size(tok) != TOKENS_PER_LINE), "token_count")
        .when(kind.isin("train", "test") & ~_is_data(tok), "bad_key")
        .when((kind == "RUL") & ~((F.size(tok) == 1) & F.get(tok, 0).rlike(INTEGER)), "bad_truth")
    )
    return t.select("file_name", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def rows_per_file(parsed: DataFrame) -> DataFrame:
    """Parsed rows per file."""
    return parsed.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
