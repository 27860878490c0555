"""The whole streaming job: four queries over one message stream.

One stateless query decodes each micro-batch once and delivers it to the
quarantine, the transactions table, the search index and the console; three
aggregation queries keep the category, day and month totals. Each query has
its own checkpoint under ``checkpoint_dir``, and every store is created from
its starting contents before the first write.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kassa.streaming import fanout, totals


@dataclass
class SalesStores:
    """Folders of the stores the job keeps current, with their starting contents."""

    transactions: str
    index: str
    category_totals: str
    day_totals: str
    month_totals: str
    quarantine: str
    console_lines: str | None = None


def start_sales_job(spark: SparkSession, messages: Callable[[], DataFrame], stores: SalesStores,
                    initial: dict[str, DataFrame], checkpoint_dir: str,
                    available_now: bool = False, processing_time: str | None = None,
                    print_console: bool = True) -> list[StreamingQuery]:
    """Start the four queries; ``messages()`` returns a fresh streaming DataFrame of the topic.

    ``initial`` maps ``transactions``, ``index``, ``category``, ``day`` and
    ``month`` to the stores' starting contents, used only when a store does
    not exist yet. Pass ``available_now=True`` to drain what has arrived and
    stop, or a ``processing_time`` such as ``"200 milliseconds"`` to bound how
    long a record waits before it is written.
    """
    root = checkpoint_dir.rstrip("/")
    txns = fanout.transactions_store(spark, stores.transactions)
    txns.create(initial["transactions"])
    index = fanout.index_store(spark, stores.index)
    index.create(initial["index"])
    out = fanout.FanOut(quarantine=stores.quarantine, transactions=txns, index=index,
                        console_lines=stores.console_lines, print_console=print_console)
    queries = [fanout.start_fanout_stream(messages(), out, f"{root}/fanout",
                                          available_now, processing_time)]
    for grain, path in ((totals.CATEGORY, stores.category_totals), (totals.DAY, stores.day_totals),
                        (totals.MONTH, stores.month_totals)):
        store = totals.totals_store(spark, path, grain)
        store.create(initial[grain])
        queries.append(totals.start_totals_stream(messages(), store, grain, f"{root}/{grain}",
                                                  available_now=available_now,
                                                  processing_time=processing_time))
    return queries
