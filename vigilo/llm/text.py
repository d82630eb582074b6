"""Column expressions for words and characters, and tables staged in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilo.plans.workspace import run_dir

#: Characters that separate words, besides the space.
OTHER_SPACES = "\t\n\x0b\x0c\r"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space. No text has no words."""
    spaced = F.coalesce(text, F.lit(""))
    for char in OTHER_SPACES:
        spaced = F.replace(spaced, F.lit(char), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder, and read back.

    Later steps reread the table instead of repeating the work before it, and
    a lost executor loses none of it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
