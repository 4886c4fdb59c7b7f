"""Small hand-built tables in the landed layouts (all values made up)."""

from __future__ import annotations

import datetime as dt

from carepulse.tables import EVALUATION_ROWS, FEED_PAGES, GRADE_COLUMNS, TOP5_ROWS, TREATMENT_ROWS

RUN1 = dt.date(2026, 12, 1)
RUN2 = dt.date(2026, 12, 2)


def ts(day: dt.date, hour: int = 1, minute: int = 0) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour, minute, 0, 123456)


def treatment(spark, rows):
    """rows: (row_id, run_date, srch, ykiho, name, addr[, fetched_at])."""
    full = [
        (r[0], r[1], r[6] if len(r) > 6 else ts(r[1]), r[2], r[3], r[4], r[5]) for r in rows
    ]
    return spark.createDataFrame(full, TREATMENT_ROWS)


def evaluation(spark, rows):
    """rows: (row_id, run_date, ykiho, name, {item_no: token})."""
    full = []
    for row_id, run, ykiho, name, tokens in rows:
        cells = [tokens.get(i + 1) for i in range(len(GRADE_COLUMNS))]
        full.append((row_id, run, ts(run), name, ykiho, *cells))
    return spark.createDataFrame(full, EVALUATION_ROWS)


def top5(spark, rows):
    """rows: (row_id, ykiho, item_no, crtrYm, [slot1..slot5])."""
    full = [(r[0], r[1], r[2], r[3], *r[4], ts(RUN1)) for r in rows]
    return spark.createDataFrame(full, TOP5_ROWS)


def pages(spark, rows):
    """rows: (page_id, request_id, run_date, feed, key, page_no, num, attempt, status, body)."""
    full = [
        (r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7], ts(r[2], 2, r[0] % 60), r[8], r[9])
        for r in rows
    ]
    return spark.createDataFrame(full, FEED_PAGES)


def envelope(items_xml: str, total: int | None = None, page: int = 1, rows: int = 100) -> str:
    tail = "" if total is None else f"<numOfRows>{rows}</numOfRows><pageNo>{page}</pageNo><totalCount>{total}</totalCount>"
    return (
        '<?xml version="1.0" encoding="UTF-8"?><response><header><resultCode>00</resultCode>'
        f"<resultMsg>NORMAL SERVICE.</resultMsg></header><body><items>{items_xml}</items>{tail}</body></response>"
    )


def item(**children) -> str:
    inner = "".join(
        f"<{k}/>" if v == "" else f"<{k}>{v}</{k}>" for k, v in children.items()
    )
    return f"<item>{inner}</item>"


def write_tables(base_dir: str, **frames) -> str:
    """Write frames as ``<base_dir>/<name>.parquet`` and return base_dir."""
    import os

    for name, df in frames.items():
        df.write.mode("overwrite").parquet(os.path.join(base_dir, f"{name}.parquet"))
    return base_dir
