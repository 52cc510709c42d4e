"""The click log: one row per ad display, a 0/1 label, 13 integer and 26 hex categorical fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_COLS = [f"i{j}" for j in range(1, 14)]
CAT_COLS = [f"c{k}" for k in range(1, 27)]
FEATURE_COLS = INT_COLS + CAT_COLS
N_FIELDS = len(FEATURE_COLS)
UNLABELLED_DAY = 23

CLICK_LOG_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType()), T.StructField("day", T.IntegerType()),
     T.StructField("label", T.IntegerType())]
    + [T.StructField(c, T.IntegerType()) for c in INT_COLS]
    + [T.StructField(c, T.StringType()) for c in CAT_COLS]
)


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("label").isNotNull())


def feature_texts() -> Column:
    """The 39 feature fields as text: integers in decimal, categoricals as stored, NULL as ''."""
    return F.array(
        *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in INT_COLS],
        *[F.coalesce(F.col(c), F.lit("")) for c in CAT_COLS],
    )


def read_click_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw click files, in one folder ``day=<n>`` for each day: ``day, line, file, block, place``.

    The last three put the lines of a day in order: by file name, part of the file, and place in that part.
    """
    return spark.read.text(path).select(
        F.col("day").cast("int").alias("day"), F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"))


def click_line_fields(line: Column) -> Column:
    """Fields of a raw line; both tabs and commas separate them."""
    return F.split(line, "[\t,]", -1)


def parse_click_fields(fields: Column) -> tuple[dict[str, Column], Column]:
    """Typed fields of a raw line, and the reason why it is bad (NULL for good lines).

    Of 40 fields the first is the label; 39 have none. Empty fields are NULL.
    """
    shift = F.size(fields) - N_FIELDS
    texts = {"label": F.when(shift == 1, F.get(fields, F.lit(0)))}
    texts |= {c: F.get(fields, shift + i) for i, c in enumerate(FEATURE_COLS)}
    texts = {c: F.when(t != "", t) for c, t in texts.items()}
    counts = ["label", *INT_COLS]
    typed = {c: F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("int")) if c in counts else t for c, t in texts.items()}
    wrong = [texts[c].isNotNull() & typed[c].isNull() for c in counts]
    reason = (F.when(~shift.isin(0, 1), F.lit("number of fields"))
              .when(F.exists(F.array(*wrong), lambda w: w), F.lit("not an integer")))
    return typed, reason
