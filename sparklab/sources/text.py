"""Plain text files: lines from path lists, delimited text and CSV."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def split_paths(paths: str | Sequence[str]) -> list[str]:
    """A comma-joined path string (or a list) to a list; repeats are kept so
    a path named twice is read twice."""
    if isinstance(paths, str):
        return [p.strip() for p in paths.split(",") if p.strip()]
    return list(paths)


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One ``value`` row per line of every listed file or glob, in list
    order, repeats included (the text source itself would de-duplicate)."""
    frames = [spark.read.text(p) for p in split_paths(paths)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


#: Every field is quoted, so blanks, line breaks and empty texts survive.
_CSV = {"header": True, "escape": '"', "nullValue": "\\N", "emptyValue": "", "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False}


def _null_marks(df: DataFrame, pattern: str, change: Callable[[Column], Column]) -> DataFrame:
    """Texts that could be taken for the null mark, changed."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({name: F.when(F.col(f"`{name}`").rlike(pattern), change(F.col(f"`{name}`"))).otherwise(F.col(f"`{name}`"))
                           for name in texts})


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header line and quoted fields; nulls are written as ``\\N``,
    and a text that is one itself with a further backslash."""
    df = _null_marks(df, r"^\\+N\z", lambda c: F.concat(F.lit("\\"), c))
    df.write.mode(mode).options(**_CSV, quoteAll=True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """Read what ``write_csv`` writes; with a schema the columns are typed and
    bound by name, without one every column is a string."""
    reader = spark.read.options(**_CSV, multiLine=True)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    return _null_marks(reader.csv(path), r"^\\{2,}N\z", lambda c: c.substr(F.lit(2), F.char_length(c)))


def write_text(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """One line per row of a single string column; ``single_file`` funnels
    the rows through one writer task, so use it only for bounded outputs."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).text(path)
