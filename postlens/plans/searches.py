"""Read-only searches of a message store by score, date and URL."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from postlens.functions.messages import select_metadata_fields
from postlens.operators import search
from postlens.operators.frames import empty_frame, union_all
from postlens.operators.ordering import number_rows
from postlens.sinks.store import MessageStore

TOP_K, MIN_SCORE = 100, 0.2


def search_store(
    store: MessageStore,
    reports: DataFrame | None = None,
    date_range: tuple[datetime, datetime] | None = None,
    urls: DataFrame | None = None,
    min_score: float = MIN_SCORE,
    k: int = TOP_K,
) -> DataFrame:
    """Run the requested searches and union the results, labelled with the `search` name and a 1-based `rank_no`.

    'score' returns the top `k` records scoring at least `min_score` for each report in `reports`.
    'date' returns the records posted within `date_range` (end exclusive), ordered by date and URL.
    'url' returns the records matching `urls`, ordered by URL.
    """
    records, results = store.read(), {}
    pruned = records.drop("reports", "predictions").withColumn(
        "metadata", select_metadata_fields("url", "date")
    )
    if reports is not None:
        results["score"] = search.top_records(records, reports, k, min_score)
    if date_range is not None:
        results["date"] = search.messages_between(
            pruned, *date_range, "metadata.url"
        ).withColumnRenamed("seq_no", "rank_no")
    if urls is not None:
        results["url"] = number_rows(
            search.lookup_by_url(pruned, urls), ["metadata.url"], "rank_no", 1
        )
    if not results:
        raise ValueError("Name at least one search: by reports, by dates or by urls.")
    labelled = [df.withColumn("search", lit(name)) for name, df in results.items()]
    return union_all(
        [
            *labelled,
            empty_frame(store.spark, "report_id string, rank_no bigint, score double"),
        ]
    ).selectExpr(
        "search",
        "report_id",
        "rank_no",
        "metadata.url",
        "metadata.date AS posted_at",
        "author",
        "message",
        "score",
    )
