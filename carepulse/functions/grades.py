"""Grade tokens of the evaluation feed: decoding, packing and scoring.

The feed gives each of 23 evaluation items as a text token.  Decoding maps
a token to a grade 0-5 (1 is best, 0 means "no grade"); an absent element
is 0.  Any other token is invalid and is reported rather than guessed.

All helpers are Column expressions built from higher-order array functions,
so a whole row's 23 grades are one expression: they stay inside whole-stage
code generation and never multiply the optimizer's constraint sets the way
23 separately aliased CASE columns do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carepulse.tables import GRADE_COLUMNS

# Grade tokens of the evaluation feed and the grade each stands for:
# "1".."5" are grades 1..5, "양호" ("good") counts as grade 1,
# "등급제외" ("excluded from grading") counts as 0.
GRADE_TOKENS = {"1": 1, "2": 2, "3": 3, "4": 4, "5": 5, "양호": 1, "등급제외": 0}

# Tokens counted separately in coverage reports.
GOOD_TOKEN = "양호"
EXCLUDED_TOKEN = "등급제외"
NUMERIC_TOKENS = ["1", "2", "3", "4", "5"]

N_ITEMS = len(GRADE_COLUMNS)


def _token_map() -> Column:
    pairs = []
    for token, grade in GRADE_TOKENS.items():
        pairs += [F.lit(token), F.lit(grade)]
    return F.create_map(*pairs)


def decode_token(token: Column) -> Column:
    """Grade of one raw token: absent gives 0, invalid gives NULL."""
    return F.when(token.isNull(), F.lit(0)).otherwise(F.try_element_at(_token_map(), token))


def is_valid_token(token: Column) -> Column:
    """True for a token that decodes (an absent token decodes to 0)."""
    return token.isNull() | token.isin(list(GRADE_TOKENS))


def token_array(columns=GRADE_COLUMNS) -> Column:
    """The raw tokens of one row, item 1 first."""
    return F.array(*[F.col(c) for c in columns])


def decode_tokens(tokens: Column) -> Column:
    """array<string> of raw tokens -> array<int> of grades (NULL where invalid)."""
    return F.transform(tokens, decode_token)


def has_invalid_token(tokens: Column) -> Column:
    """True when some token of the array cannot be decoded."""
    return F.exists(tokens, lambda t: ~is_valid_token(t))


def first_invalid_item(tokens: Column) -> Column:
    """1-based item number of the first invalid token, NULL when all decode."""
    flagged = F.transform(tokens, lambda t, i: F.when(~is_valid_token(t), i + 1))
    return F.array_min(flagged)


def grade_to_score(grade: Column) -> Column:
    """Score where higher is better: grade g in 1..5 scores 6 - g, else 0."""
    return F.when(grade.between(1, 5), F.lit(6) - grade).otherwise(F.lit(0))


def scores(grades: Column) -> Column:
    """array<int> of grades -> array<int> of scores; zeros stay zero."""
    return F.transform(grades, grade_to_score)


def graded_items(grades: Column) -> Column:
    """array<struct<item_no, grade>> of the positions holding a grade 1..5."""
    indexed = F.transform(
        grades, lambda g, i: F.struct((i + 1).cast("int").alias("item_no"), g.alias("grade"))
    )
    return F.filter(indexed, lambda x: x["grade"].between(1, 5))


def _token_case_sql(column: str) -> str:
    return (
        f"CASE WHEN {column} IS NULL THEN 0 "
        f"WHEN {column} IN ('1','2','3','4','5') THEN CAST({column} AS INTEGER) "
        f"WHEN {column} = '{GOOD_TOKEN}' THEN 1 WHEN {column} = '{EXCLUDED_TOKEN}' THEN 0 END"
    )


# SQL (DuckDB and Spark SQL) for the list of 23 decoded grades of a row,
# NULL at an invalid token; used by the expected-result SQL of the reports.
GRADE_LIST_SQL = "[" + ", ".join(_token_case_sql(c) for c in GRADE_COLUMNS) + "]"
