"""Text helpers: Unicode-aware name matching and address splitting."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_text(text: str) -> str:
    """NFC normalisation followed by Unicode case folding."""
    return unicodedata.normalize("NFC", text).casefold()


@F.pandas_udf(T.StringType())
def folded(names: pd.Series) -> pd.Series:
    """Column version of ``fold_text``; Arrow batches, NULL stays NULL.

    Spark SQL has no Unicode normalisation function, so this one step runs
    in Python, a batch at a time.
    """
    return names.map(lambda s: None if s is None else fold_text(s))


def address_words(addr: Column) -> Column:
    """Words of an address: runs of non-space characters split on U+0020."""
    return F.filter(F.split(addr, " +"), lambda w: w != F.lit(""))


def address_parts(addr: Column) -> Column:
    """struct(region, district, rest) of an address, NULLs where missing."""
    words = address_words(addr)
    rest = F.when(F.size(words) > 2, F.array_join(F.slice(words, 3, F.size(words)), " "))
    return F.struct(
        F.get(words, 0).alias("region"), F.get(words, 1).alias("district"), rest.alias("rest")
    )


_WHITE_SPACE = r"(?U)\s+"


def stripped(text: Column) -> Column:
    """Text without outer Unicode white space."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


@F.pandas_udf(T.StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Text in Unicode NFC, which Spark SQL cannot make; NULL stays NULL."""
    return texts.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def tidied(text: Column) -> Column:
    """NFC without outer white space, each inner stretch of it made one space."""
    return F.trim(F.regexp_replace(composed(text), _WHITE_SPACE, " "))
