"""Archived feed responses: classification, item scan, ingest and reports.

The archive holds one row per HTTP response: the page of a logical request
it answers, the attempt number, the status and the body.  Each job parses
each body once (``parse_pages``) and keeps only the parsed fields, so the
large text column is dropped right after the parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions import grades as G
from carepulse.functions.xml import parse_body
from carepulse.tables import GRADE_COLUMNS, TOP5_SLOTS, read_table
from carepulse.workspace import prepare_workers

GOOD_OUTCOMES = ["items", "empty"]
FAILED_OUTCOMES = ["no_response", "http_error", "malformed", "error_document"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Archive rows with the parsed body ``p`` in place of ``body``.

    Pages are parsed where they are read, so response bodies are never
    shuffled.  Filter the rows before this step: the parse is marked as one
    that Spark may not move filters below.
    """
    prepare_workers(pages.sparkSession)
    return pages.withColumn("p", parse_body("body")).drop("body")


def parsed_archive(spark: SparkSession, base_dir: str, *feeds: str) -> DataFrame:
    """The parsed pages of the given feeds, or of all; only theirs are read and parsed."""
    pages = read_table(spark, base_dir, "feed_pages")
    return parse_pages(pages.where(F.col("feed").isin(*feeds)) if feeds else pages)


def outcome(status: Column | None = None) -> Column:
    """Outcome of a parsed archive row, first rule that applies."""
    status = F.col("http_status") if status is None else status
    p = F.col("p")
    return (
        F.when(p["well_formed"].isNull(), "no_response")
        .when(F.coalesce(status != 200, F.lit(True)), "http_error")
        .when(~p["well_formed"], "malformed")
        .when(~p["has_body"], "error_document")
        .when(F.size(p["items"]) == 0, "empty")
        .otherwise("items")
    )


def is_usable(status: Column | None = None) -> Column:
    """A page an ingest job may count: 200, well formed, response with body."""
    status = F.col("http_status") if status is None else status
    p = F.col("p")
    return (
        F.coalesce(status == 200, F.lit(False))
        & F.coalesce(p["well_formed"], F.lit(False))
        & F.coalesce(p["root"] == "response", F.lit(False))
        & F.coalesce(p["has_body"], F.lit(False))
    )


def field(name: str) -> Column:
    """Text of the item's first child called ``name``; NULL when absent."""
    return F.try_element_at(F.col("fields"), F.lit(name))


def classify(parsed: DataFrame) -> DataFrame:
    """Outcome, item count and result code of each parsed archive row."""
    o = outcome()
    return parsed.select(
        "*",
        o.alias("outcome"),
        F.when(o == "items", F.size("p.items")).otherwise(0).cast("int").alias("n_items"),
        F.col("p.result_code").alias("result_code"),
    )


def classify_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per archived response: outcome, item count, result code."""
    parsed = parsed_archive(spark, base_dir)
    return classify(parsed).select("page_id", "feed", "outcome", "n_items", "result_code")


def xml_item_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every item element of every well-formed archived body, as a field map."""
    parsed = parsed_archive(spark, base_dir)
    return (
        parsed.where(F.col("p.well_formed"))
        .select("page_id", F.posexplode("p.items").alias("pos", "fields"))
        .select("page_id", (F.col("pos") + 1).cast("int").alias("item_no"), "fields")
    )


def counted_pages(parsed: DataFrame, feeds) -> DataFrame:
    """For each (request_id, page_no) of the feed(s), its usable copy of lowest attempt.

    Ties on the attempt go to the first archived copy (smallest page_id), so
    re-fetched or duplicated pages never add rows.  The window partitions by
    page, so each partition holds at most a handful of copies.
    """
    feeds = [feeds] if isinstance(feeds, str) else list(feeds)
    w = Window.partitionBy("request_id", "page_no").orderBy("attempt", "page_id")
    return (
        parsed.where(F.col("feed").isin(feeds) & is_usable())
        .withColumn("_k", F.row_number().over(w))
        .where(F.col("_k") == 1)
        .drop("_k")
    )


def page_items(pages: DataFrame) -> DataFrame:
    """One row per item of each page, with ``item_no`` from 1 and ``fields``."""
    return pages.select(
        "*", F.posexplode("p.items").alias("_pos", "fields")
    ).withColumn("item_no", (F.col("_pos") + 1).cast("int")).drop("_pos", "p")


def treatment_items(parsed: DataFrame) -> DataFrame:
    """Items of counted treatment pages with their listing fields."""
    items = page_items(counted_pages(parsed, "treatment"))
    return items.select(
        "page_id", "run_date", "request_id", "page_no", "item_no",
        F.col("request_key").alias("srch"),
        field("ykiho").alias("ykiho"), field("yadmNm").alias("name"), field("addr").alias("addr"),
    )


def treatment_reject_reason() -> Column:
    return (
        F.when(F.col("ykiho").isNull(), "missing_ykiho")
        .when(F.col("name").isNull(), "missing_name")
        .when(F.col("addr").isNull(), "missing_addr")
    )


TREATMENT_LANDED = ["run_date", "request_id", "page_no", "item_no", "srch", "ykiho", "name", "addr"]


def ingest_treatment(parsed: DataFrame) -> DataFrame:
    """Landed treatment listing rows from parsed archive rows."""
    return treatment_items(parsed).where(treatment_reject_reason().isNull()).select(*TREATMENT_LANDED)


def ingest_treatment_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Treatment listing rows of every archived treatment page."""
    return ingest_treatment(parsed_archive(spark, base_dir, "treatment"))


def evaluation_items(parsed: DataFrame) -> DataFrame:
    """Items of counted evaluation pages with raw tokens and decoded grades."""
    items = page_items(counted_pages(parsed, "evaluation"))
    tokens = F.array(*[field(c) for c in GRADE_COLUMNS])
    return items.select(
        "page_id", "run_date", "request_id", "page_no", "item_no",
        field("yadmNm").alias("name"), field("ykiho").alias("ykiho"),
        tokens.alias("tokens"),
    ).withColumn("grades", G.decode_tokens(F.col("tokens")))


def evaluation_reject_reason() -> Column:
    return (
        F.when(F.col("ykiho").isNull(), "missing_ykiho")
        .when(F.col("name").isNull(), "missing_name")
        .when(F.exists("grades", lambda g: g.isNull()), "invalid_grade")
    )


EVALUATION_LANDED = ["run_date", "request_id", "page_no", "item_no", "name", "ykiho"] + GRADE_COLUMNS


def ingest_evaluation(parsed: DataFrame) -> DataFrame:
    """Landed evaluation rows (23 decoded INT grade columns)."""
    items = evaluation_items(parsed).where(evaluation_reject_reason().isNull())
    return items.select(
        "run_date", "request_id", "page_no", "item_no", "name", "ykiho",
        *[F.col("grades")[i].alias(c) for i, c in enumerate(GRADE_COLUMNS)],
    )


def ingest_evaluation_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evaluation rows of every archived evaluation page, grades decoded."""
    return ingest_evaluation(parsed_archive(spark, base_dir, "evaluation"))


def ingest_top5(parsed: DataFrame) -> DataFrame:
    """One row per top-5 item of counted pages; ykiho is the requested id."""
    items = page_items(counted_pages(parsed, "top5"))
    return items.select(
        "run_date", "request_id", F.col("request_key").alias("ykiho"), "item_no",
        field("crtrYm").alias("crtrYm"),
        F.array_compact(F.array(*[field(c) for c in TOP5_SLOTS])).alias("top5"),
    )


def ingest_top5_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-5 rows of every archived top-5 page."""
    return ingest_top5(parsed_archive(spark, base_dir, "top5"))


def counted_items(parsed: DataFrame, feeds) -> DataFrame:
    """Items of the counted pages of several feeds, in one pass."""
    return page_items(counted_pages(parsed, feeds))


def item_rejects(parsed: DataFrame) -> DataFrame:
    """Items of counted treatment and evaluation pages that ingest leaves out.

    Reason: the first of missing_ykiho, missing_name, missing_addr
    (treatment), invalid_grade (evaluation, with the first invalid element
    named in ``detail``).  ``run_date`` is the page's run.
    """
    items = counted_items(parsed, ["treatment", "evaluation"])
    grades = G.decode_tokens(F.array(*[field(c) for c in GRADE_COLUMNS]))
    is_treatment = F.col("feed") == "treatment"
    bad_grade = ~is_treatment & F.exists(grades, lambda g: g.isNull())
    reason = (
        F.when(field("ykiho").isNull(), "missing_ykiho")
        .when(field("yadmNm").isNull(), "missing_name")
        .when(is_treatment & field("addr").isNull(), "missing_addr")
        .when(bad_grade, "invalid_grade")
    )
    first_bad = F.array_min(F.transform(grades, lambda g, i: F.when(g.isNull(), i + 1)))
    return items.select(
        "page_id", "feed", "item_no", reason.alias("reason"),
        F.when(reason == "invalid_grade", F.format_string("asmGrd%02d", first_bad)).alias("detail"),
        "run_date",
    ).where(F.col("reason").isNotNull())


def never_good_requests(parsed: DataFrame) -> DataFrame:
    """Requests none of whose archived responses is usable, with their pages."""
    return (
        parsed.groupBy("run_date", "feed", "request_id")
        .agg(
            F.first("request_key", ignorenulls=True).alias("request_key"),
            F.bool_or(is_usable()).alias("_good"),
            F.count(F.lit(1)).alias("responses"),
        )
        .where(~F.col("_good"))
        .drop("_good")
    )


def feed_item_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected feed items with the reason and, for grades, the element."""
    return item_rejects(parsed_archive(spark, base_dir, "treatment", "evaluation")).drop("run_date")


def unusable_pages(parsed: DataFrame) -> DataFrame:
    """Archive rows that an ingest job cannot count, with their outcome."""
    return classify(parsed).where(~is_usable()).select(
        "page_id", "request_id", "page_no", "attempt", "feed", "run_date", "outcome", "http_status"
    )


def fetch_attempts(parsed: DataFrame) -> DataFrame:
    """Per (request_id, page_no): attempts, first and last outcome, recovery."""
    c = classify(parsed).withColumn("good", F.col("outcome").isin(GOOD_OUTCOMES))
    order = F.struct("attempt", "page_id")
    return (
        c.groupBy("request_id", "page_no")
        .agg(
            F.first("feed").alias("feed"),
            F.first("run_date").alias("run_date"),
            F.count(F.lit(1)).alias("attempts"),
            F.min_by("outcome", order).alias("first_outcome"),
            F.max_by("outcome", order).alias("last_outcome"),
            F.bool_or("good").alias("good"),
            F.min_by("good", order).alias("first_good"),
        )
        .withColumn("recovered", ~F.col("first_good") & F.col("good"))
        .drop("first_good")
    )


def fetch_retry_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many fetches each requested page took and whether it recovered."""
    return fetch_attempts(parsed_archive(spark, base_dir))


_MOST_PAGES = 1_000_000


def missing_pages(parsed: DataFrame) -> DataFrame:
    """Pages of each request that never came back usable.

    For a request with usable pages, the expected page count is the largest
    ceil(totalCount / num_of_rows) (at least 1) over them, and every page
    number up to it without a usable copy is missing.  A count of more than a
    million pages is taken for nonsense and expects one page.  A request with
    no usable page lists each page number it tried, with ``expected`` NULL.
    """
    c = classify(parsed).withColumn("good", F.col("outcome").isin(GOOD_OUTCOMES))
    total = F.col("p.total_count").try_cast("bigint")
    pages = F.ceil(F.try_divide(total, F.col("num_of_rows")))
    pages_needed = F.greatest(F.when(pages <= _MOST_PAGES, pages).cast("int"), F.lit(1))
    per_page = c.groupBy("request_id", "page_no").agg(
        F.first("feed").alias("feed"),
        F.first("run_date").alias("run_date"),
        F.first("request_key", ignorenulls=True).alias("request_key"),
        F.bool_or("good").alias("good"),
        F.max(F.when(F.col("good"), pages_needed)).alias("needed"),
    )
    per_request = per_page.groupBy("request_id").agg(
        F.first("feed").alias("feed"),
        F.first("run_date").alias("run_date"),
        F.first("request_key", ignorenulls=True).alias("request_key"),
        F.max("needed").alias("expected"),
        F.collect_list(F.when(F.col("good"), F.col("page_no"))).alias("good_pages"),
        F.collect_list("page_no").alias("tried"),
    )
    # Requests with usable pages list the expected pages they lack; the
    # others list every page they tried.  One generator covers both.
    pages_missing = F.when(
        F.col("expected").isNotNull(),
        F.array_except(F.sequence(F.lit(1), F.col("expected")), F.col("good_pages")),
    ).otherwise(F.array_distinct("tried"))
    return per_request.select(
        "request_id", "feed", "run_date", "request_key",
        F.explode(F.transform(pages_missing, lambda x: x.cast("int"))).alias("page_no"),
        F.col("expected").cast("int").alias("expected"),
    )


def missing_pages_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages of each archived request that never came back usable."""
    return missing_pages(parsed_archive(spark, base_dir))


TREATMENT_CODE_COUNT = 37


def completeness(pages: DataFrame, missing: DataFrame) -> DataFrame:
    """Per run: codes requested and complete, evaluation completeness.

    ``pages`` supplies the requests (only its small columns are read);
    ``missing`` is the missing-pages table.  Requests are reduced to one
    row per (run, feed, key) with their missing pages, then to one row per
    run, so each input is read once.
    """
    miss_per_request = missing.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_missing"))
    per_key = (
        pages.select("run_date", "feed", "request_id", "request_key")
        .distinct()
        .join(miss_per_request, "request_id", "left")
        .groupBy("run_date", "feed", "request_key")
        .agg(F.sum(F.coalesce("n_missing", F.lit(0))).alias("m"))
    )
    code = (F.col("feed") == "treatment") & F.col("request_key").isNotNull()
    is_eval = F.col("feed") == "evaluation"
    out = per_key.groupBy("run_date").agg(
        F.count_if(code).alias("treatment_codes"),
        F.count_if(code & (F.col("m") == 0)).alias("codes_complete"),
        F.coalesce(F.bool_and(F.when(is_eval, F.col("m") == 0)), F.lit(False)).alias("evaluation_complete"),
        F.sum("m").cast("bigint").alias("missing_pages"),
    )
    return out.withColumn(
        "complete",
        (F.col("treatment_codes") == TREATMENT_CODE_COUNT)
        & (F.col("codes_complete") == TREATMENT_CODE_COUNT)
        & F.col("evaluation_complete"),
    )


def run_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: are all treatment codes and the evaluation feed complete?"""
    pages = read_table(spark, base_dir, "feed_pages")
    requests = pages.select("run_date", "feed", "request_id", "request_key")
    return completeness(requests, missing_pages(parse_pages(pages)))


def response_counts(parsed: DataFrame) -> DataFrame:
    """Per (run, feed): requests, pages, requests without items, failed pages."""
    c = classify(parsed)
    per_request = c.groupBy("run_date", "feed", "request_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.bool_or(F.col("outcome") == "items").alias("has_items"),
        F.count_if(F.col("outcome").isin(FAILED_OUTCOMES)).alias("failed"),
    )
    return per_request.groupBy("run_date", "feed").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("pages").alias("pages"),
        F.count_if(~F.col("has_items")).alias("requests_without_items"),
        F.sum("failed").alias("failed_pages"),
    )


def empty_response_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests made and requests that never returned an item, per run and feed."""
    return response_counts(parsed_archive(spark, base_dir))
