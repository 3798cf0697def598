"""Fetching score pages and storing them as new snapshots.

Downloads run on the executors inside ``mapInPandas``: each task fetches the
URLs of its own partition, so many pages are fetched in parallel and no page
body passes through the driver.  A failed fetch yields a NULL body and an
error text instead of failing the job, so one bad URL cannot stop the rest.
"""

from __future__ import annotations

import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votedelta.session import ship_package

_FETCHED = "url string, html string, error string"


def _fetch(timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies, errors = [], []
            for url in batch["url"]:
                try:
                    with urllib.request.urlopen(url, timeout=timeout) as response:
                        charset = response.headers.get_content_charset() or "utf-8"
                        bodies.append(response.read().decode(charset, errors="replace"))
                        errors.append(None)
                except (OSError, ValueError) as exc:
                    bodies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"url": list(batch["url"]), "html": bodies, "error": errors})
    return run


def fetch_pages(urls: DataFrame, timeout: float = 60.0) -> DataFrame:
    """Fetch each row's ``url``: url, html (NULL on failure) and error."""
    ship_package(urls.sparkSession)
    return urls.select("url").mapInPandas(_fetch(timeout), _FETCHED)


def new_snapshots(fetched: DataFrame, existing_pages: DataFrame) -> DataFrame:
    """Successful fetches as score page rows stamped with the fetch time.

    New page ids are unique and larger than every existing id: the largest
    existing id (one aggregated value) plus a per-row id that Spark assigns
    without any shuffle.
    """
    top = existing_pages.agg(F.max("page_id").alias("top")).first()["top"] or 0
    ok = fetched.where(F.col("html").isNotNull())
    return ok.select(
        (F.lit(top + 1) + F.monotonically_increasing_id()).cast("long").alias("page_id"),
        "url",
        F.localtimestamp().alias("fetched_at"),
        "html",
    )
